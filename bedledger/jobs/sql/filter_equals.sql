-- The active rule versions.
SELECT * FROM allocation_rules WHERE entitytypeenum = 'ACTIVE'
