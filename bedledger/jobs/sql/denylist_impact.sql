-- What each denied name removes and displaces.
WITH versions AS ${shared/report_cells},
winners AS ${shared/location_winners}
SELECT d.name, string_agg(DISTINCT level, ', ' ORDER BY level) AS levels,
    (SELECT count(*) FROM versions AS v WHERE v.name = d.name) AS rule_rows,
    (
        SELECT coalesce(sum(len(location_names)), 0)::BIGINT
        FROM versions AS v WHERE v.name = d.name AND is_current
    ) AS removed_rows,
    (SELECT count(*) FROM winners AS w WHERE w.name = d.name) AS locations_won,
    (
        SELECT count(DISTINCT v.name)
        FROM winners AS w JOIN versions AS v ON v.location IS NOT DISTINCT FROM w.location
        WHERE w.name = d.name AND v.active AND v.name NOT IN (SELECT name FROM denylist)
    ) AS shadowed_names
FROM denylist AS d
GROUP BY d.name
