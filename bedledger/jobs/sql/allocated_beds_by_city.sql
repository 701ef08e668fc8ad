-- Beds per city and booking label.
SELECT city_name, booking_label, count(*) AS properties, coalesce(sum(bed_count), 0)::BIGINT AS beds,
    sum(coalesce(bed_count, 0) * coalesce(percentage, 0) / 100) AS allocated_beds
FROM (
    SELECT city_name, bed_count, booking_labels,
        unnest(['S21', 'Scholar', 'Working Professional', 'Hydra', 'Coaching']) AS booking_label,
        unnest([100, scholar_pct, wp_pct, hydra_pct, coaching_pct]) AS percentage
    FROM ${shared/governed_residences}
)
WHERE booking_label IN booking_labels
GROUP BY city_name, booking_label
