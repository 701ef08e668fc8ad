-- What each published rule governs once more specific and newer rules have had their pick.
SELECT name, id, location_type, len(places)::INT AS place_count,
    if('S21' IN booking_labels, 100, 0)
        + coalesce(try_cast(scholar AS DOUBLE), 0)
        + coalesce(try_cast(working_professional AS DOUBLE), 0)
        + coalesce(try_cast(hydra AS DOUBLE), 0)
        + coalesce(try_cast(coaching AS DOUBLE), 0) AS offered_pct,
    coalesce(properties, 0) AS properties, coalesce(beds, 0)::BIGINT AS beds
FROM ${shared/report_cells}
LEFT JOIN (
    SELECT age, count(*) AS properties, sum(bed_count) AS beds
    FROM ${shared/governed_residences}
    GROUP BY age
) USING (age)
WHERE published
