-- The newest location winner of each name, and whether that name is denied.
SELECT *, coalesce(name IN (SELECT name FROM denylist), false) AS denied
FROM ${shared/location_winners}
QUALIFY age = min(age) OVER (PARTITION BY name)
