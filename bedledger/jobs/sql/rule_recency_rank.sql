-- The number of each version within its name, newest first.
SELECT name, row_number() OVER (PARTITION BY name ORDER BY age) AS recency_rank,
    id, entitytypeenum, updatedat
FROM ${shared/ordered_rules}
