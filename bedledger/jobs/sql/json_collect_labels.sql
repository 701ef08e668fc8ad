-- The location labels of every version.
SELECT id, location_labels FROM ${shared/read_rules}
