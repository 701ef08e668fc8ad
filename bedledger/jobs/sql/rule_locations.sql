-- One row per version and piece of its location.
SELECT id, name, updatedat, generate_subscripts(location_names, 1)::INT AS piece_number,
    unnest(location_names) AS location_name
FROM ${shared/report_cells}
