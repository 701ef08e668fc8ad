-- Each city's ten largest live residences without a rule.
SELECT city_name, (row_number() OVER by_size)::INT AS size_rank,
    residence_name, micromarket_id, bed_count,
    count(*) OVER (PARTITION BY city_name) AS uncovered_rows, city_rows
FROM (SELECT *, count(*) OVER (PARTITION BY city_name) AS city_rows FROM ${residence_allocation})
WHERE location_type IS NULL
WINDOW by_size AS (
    PARTITION BY city_name
    ORDER BY bed_count DESC NULLS LAST, residence_name NULLS LAST, micromarket_id NULLS LAST
)
QUALIFY size_rank <= 10
