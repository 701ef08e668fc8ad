-- One row per version and defect.
SELECT id, name, updatedat, problem
FROM (
    SELECT id, name, updatedat, unnest([
        CASE WHEN id IS NULL OR id = '' THEN 'no_id' END,
        CASE WHEN name IS NULL OR name = '' THEN 'no_name' END,
        CASE WHEN updatedat IS NULL THEN 'undated' END,
        CASE WHEN NOT active AND upper(trim(entitytypeenum, ' ')) = 'ACTIVE'
            THEN 'status_spelling' END,
        CASE WHEN pieces = [] THEN 'no_location' END,
        CASE WHEN location_type IS NULL OR location_type = '' THEN 'no_location_type' END,
        CASE WHEN NOT list_has_all(
            ['S21', 'Scholar', 'Working Professional', 'Hydra', 'Coaching'], booking_labels
        ) THEN 'unknown_booking_label' END,
        CASE WHEN (scholar || working_professional || hydra || coaching) IS NULL
            THEN 'missing_percentage' END,
        CASE WHEN list_filter(
            [scholar_pct, wp_pct, hydra_pct, coaching_pct], lambda p: p < 0 OR p > 100 OR isnan(p)
        ) <> [] THEN 'percentage_range' END
    ]) AS problem
    FROM ${shared/report_cells}
)
WHERE problem IS NOT NULL
