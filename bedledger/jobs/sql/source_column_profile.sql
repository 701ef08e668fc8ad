-- Exact statistics of every source column. The outer joins keep the columns of an empty table.
WITH anchor AS (SELECT 1),
cells AS (
    SELECT 'allocation_rules' AS table_name, * FROM (
        SELECT COLUMNS(t.*)::VARCHAR
        FROM anchor LEFT JOIN (SELECT *, true AS present FROM allocation_rules) AS t ON true
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE present)))
    UNION ALL
    SELECT 'residences', * FROM (
        SELECT COLUMNS(t.*)::VARCHAR
        FROM anchor LEFT JOIN (SELECT *, true AS present FROM residences) AS t ON true
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE present)))
    UNION ALL
    SELECT 'micromarkets', * FROM (
        SELECT COLUMNS(t.*)::VARCHAR
        FROM anchor LEFT JOIN (SELECT *, true AS present FROM micromarkets) AS t ON true
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE present)))
    UNION ALL
    SELECT 'cities', * FROM (
        SELECT COLUMNS(t.*)::VARCHAR
        FROM anchor LEFT JOIN (SELECT *, true AS present FROM cities) AS t ON true
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE present)))
),
counted AS (
    SELECT table_name, column_name,
        NOT regexp_matches(column_name, '(updatedat|percentage|_count)$') AS is_text,
        if(value = '-0.0' AND NOT is_text, '0.0', value) AS cell, count(present) AS n
    FROM cells
    GROUP BY ALL
)
SELECT table_name, column_name, sum(n)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count, count(cell) AS distinct_count,
    coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count,
    (max(length(cell)) FILTER (is_text))::INT AS max_length
FROM counted
GROUP BY table_name, column_name
