-- The joined location labels of every version, split at commas.
SELECT id, string_split(location_text, ',') AS tokens FROM ${shared/read_rules}
