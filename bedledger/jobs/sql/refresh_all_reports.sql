-- What the two targets hold after a refresh.
SELECT 'allocation' AS target, count(*) AS row_count,
    'uuid, scc_name, scholar_pct, wp_pct, hydra_pct, coaching_pct, location_type, location_name, '
    || 'booking_type, s21, scholar, working_professional, hydra, coaching' AS header
FROM ${allocation_report}
UNION ALL
SELECT 'live_properties', count(*),
    'residence_name, core_residence_name, residence_category, gender, room_count, bed_count, '
    || 'micromarket_name, micromarket_id, city_name'
FROM ${live_property_report}
