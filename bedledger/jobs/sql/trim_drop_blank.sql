-- The stripped, non-empty location tokens of every version.
SELECT id, pieces AS tokens FROM ${shared/read_rules}
