-- Every place that a version has and the one before lacks, or the other way.
WITH pairs AS (
    SELECT name, updatedat, id, places,
        lag(places, 1, []) OVER (PARTITION BY name ORDER BY updatedat) AS earlier
    FROM ${shared/timeline}
)
SELECT name, updatedat, unnest(list_filter(places, lambda p: p NOT IN earlier)) AS location_name,
    id, 'added' AS movement
FROM pairs
UNION ALL
SELECT name, updatedat, unnest(list_filter(earlier, lambda p: p NOT IN places)), id, 'removed'
FROM pairs
