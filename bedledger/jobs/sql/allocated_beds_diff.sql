-- Allocated beds per city and booking label, before and after the feed.
WITH everything AS ${shared/rules_with_feed}
SELECT coalesce(o.city_name, n.city_name) AS city_name,
    coalesce(o.booking_label, n.booking_label) AS booking_label,
    coalesce(o.allocated_beds, 0) AS old_beds, coalesce(n.allocated_beds, 0) AS new_beds
FROM ${allocated_beds_by_city} AS o
FULL JOIN (WITH allocation_rules AS (FROM everything) FROM ${allocated_beds_by_city}) AS n
    ON o.city_name IS NOT DISTINCT FROM n.city_name AND o.booking_label = n.booking_label
