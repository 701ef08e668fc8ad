-- Rule names that equal a denied name only after folding.
SELECT r.name, d.name AS denied_name, count(*) AS rule_rows,
    r.name IN (SELECT name FROM ${current_rules} WHERE name IS NOT NULL) AS published
FROM allocation_rules AS r
JOIN (SELECT DISTINCT name FROM denylist) AS d
    ON lower(trim(regexp_replace(r.name, '[\pZ\t-\r\x{85}]+', ' ', 'g')))
        = lower(trim(regexp_replace(d.name, '[\pZ\t-\r\x{85}]+', ' ', 'g')))
WHERE r.name NOT IN (SELECT name FROM denylist)
GROUP BY r.name, d.name
