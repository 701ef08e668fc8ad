-- Residences that are left out of the report, or kept although they look dropped.
SELECT residence_name, core_residence_name, micromarket_id, bed_count, CASE
    WHEN residence_name IS NULL OR core_residence_name IS NULL THEN 'null_name'
    WHEN contains(residence_name, 'Dropped') THEN 'name_marked'
    WHEN ends_with(core_residence_name, 'Dropped') THEN 'core_marked'
    WHEN regexp_matches(residence_name || ' ' || core_residence_name, 'dropped', 'i')
        THEN 'kept_suspect'
END AS verdict
FROM residences
WHERE verdict IS NOT NULL
