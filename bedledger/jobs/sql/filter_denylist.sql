-- Rule versions whose name is not denied.
SELECT * FROM allocation_rules WHERE name IS NULL OR name NOT IN (SELECT name FROM denylist)
