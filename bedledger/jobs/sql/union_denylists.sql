-- Each denied name once, with its number of rule versions.
SELECT d.name, count(r.name) AS rule_rows
FROM (SELECT DISTINCT name FROM denylist) AS d
LEFT JOIN allocation_rules AS r ON r.name = d.name
GROUP BY d.name
