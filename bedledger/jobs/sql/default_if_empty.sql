-- The location tokens of every version, or a single ''.
SELECT id, location_names AS tokens FROM ${shared/report_cells}
