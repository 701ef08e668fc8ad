-- Sets of places that active versions write as several texts.
SELECT array_to_string(r.places, ', ') AS places, count(DISTINCT location) AS document_count,
    count(*) AS active_rows, count(*) FILTER (is_current) AS current_count
FROM ${shared/read_rules} AS r
WHERE active AND r.places <> []
GROUP BY r.places
HAVING document_count >= 2
