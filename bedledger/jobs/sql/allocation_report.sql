-- The percentages in force, one row per published rule and piece of its location.
SELECT uuid, scc_name, scholar_pct, wp_pct, hydra_pct, coaching_pct, location_type,
    unnest(location_names) AS location_name, booking_type,
    s21, scholar, working_professional, hydra, coaching
FROM ${shared/report_cells}
WHERE published
