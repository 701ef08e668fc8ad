-- Runs of saves of one name that are at most 30 minutes apart.
WITH instants AS (
    SELECT name, updatedat, count(*) AS edits, count(*) FILTER (entitytypeenum = 'ACTIVE') AS active,
        updatedat > lag(updatedat) OVER (PARTITION BY name ORDER BY updatedat) + INTERVAL 30 MINUTE
            AS opens
    FROM (SELECT DISTINCT * FROM allocation_rules WHERE name IS NOT NULL AND updatedat IS NOT NULL)
    GROUP BY name, updatedat
)
SELECT name, min(updatedat) AS first_edit, max(updatedat) AS last_edit,
    sum(edits)::BIGINT AS edit_count, sum(active)::BIGINT AS active_count
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY name ORDER BY updatedat) AS session
    FROM instants
)
GROUP BY name, session
