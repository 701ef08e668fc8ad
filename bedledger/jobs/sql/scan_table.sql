-- The rule history.
SELECT * FROM allocation_rules
