-- The active, dated versions of each name, one per instant.
SELECT * FROM ${shared/read_rules}
WHERE active AND updatedat IS NOT NULL
QUALIFY age = min(age) OVER (PARTITION BY name, updatedat)
