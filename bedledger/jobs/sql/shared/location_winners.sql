-- The newest active version of each location document.
SELECT * FROM ${shared/ordered_rules}
WHERE entitytypeenum = 'ACTIVE'
QUALIFY age = min(age) OVER (PARTITION BY location)
