-- The newest active version of each name.
SELECT * EXCLUDE (age) FROM ${shared/ordered_rules}
WHERE entitytypeenum = 'ACTIVE'
QUALIFY age = min(age) OVER (PARTITION BY name)
