-- The kind of JSON value in every location document.
SELECT id, CASE WHEN json_valid(location) THEN CASE
    WHEN json_type(location) IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(json_type(location))
    WHEN json_type(location) = 'VARCHAR' THEN 'string'
    ELSE 'number'
END END AS kind
FROM allocation_rules
