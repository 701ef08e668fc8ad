-- Each live residence with its most specific rule.
SELECT residence_name, micromarket_id, micromarket_name, city_name, bed_count, location_type,
    uuid, scc_name, scholar_pct, wp_pct, hydra_pct, coaching_pct, booking_type
FROM ${shared/governed_residences}
