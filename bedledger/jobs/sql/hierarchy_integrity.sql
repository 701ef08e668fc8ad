-- Repeated and dangling keys, with the report rows that they affect.
WITH report AS ${shared/located_residences},
problems AS (
    SELECT 'repeated_micromarket' AS problem, uuid AS key_value, count(*) AS source_rows
    FROM micromarkets WHERE uuid IS NOT NULL GROUP BY uuid HAVING count(*) > 1
    UNION ALL
    SELECT 'repeated_city', uuid, count(*)
    FROM cities WHERE uuid IS NOT NULL GROUP BY uuid HAVING count(*) > 1
    UNION ALL
    SELECT 'unknown_micromarket', micromarket_id, count(*)
    FROM residences ANTI JOIN micromarkets ON uuid = micromarket_id GROUP BY micromarket_id
    UNION ALL
    SELECT 'unknown_city', city_id, count(*)
    FROM micromarkets ANTI JOIN cities ON cities.uuid = city_id GROUP BY city_id
)
SELECT *, CASE WHEN problem LIKE '%micromarket'
    THEN (SELECT count(*) FROM report WHERE micromarket_id IS NOT DISTINCT FROM key_value)
    ELSE (SELECT count(matched_micromarket) FROM report WHERE city_id IS NOT DISTINCT FROM key_value)
END AS report_rows
FROM problems
