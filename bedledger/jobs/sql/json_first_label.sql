-- The location type of every version.
SELECT id, location_type FROM ${shared/read_rules}
