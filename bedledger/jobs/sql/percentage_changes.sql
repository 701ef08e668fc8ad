-- Every percentage that differs from the version before.
SELECT name, updatedat, booking_label, id, lag(new_value) OVER in_time AS old_value, new_value
FROM (
    SELECT name, updatedat, id,
        unnest(['Scholar', 'Working Professional', 'Hydra', 'Coaching']) AS booking_label,
        unnest([
            scholardistributionpercentage, professionaldistributionpercentage,
            hydradistributionpercentage, coachingdistributionpercentage
        ]) AS new_value
    FROM ${shared/timeline}
)
WINDOW in_time AS (PARTITION BY name, booking_label ORDER BY updatedat)
QUALIFY row_number() OVER in_time > 1 AND old_value IS DISTINCT FROM new_value
