-- Live beds per city, category and gender.
SELECT city_name, residence_category,
    sum(if(kind = 'MALE', beds, 0))::BIGINT AS male_beds,
    sum(if(kind = 'FEMALE', beds, 0))::BIGINT AS female_beds,
    sum(if(kind = 'MIXED', beds, 0))::BIGINT AS mixed_beds,
    sum(if(kind IN ('MALE', 'FEMALE', 'MIXED'), 0, beds))::BIGINT AS other_beds,
    sum(beds) / nullif(sum(sum(beds)) OVER (PARTITION BY city_name), 0) AS city_share
FROM (
    SELECT *, upper(trim(gender, ' ')) AS kind, coalesce(bed_count, 0) AS beds
    FROM ${live_property_report}
)
GROUP BY city_name, residence_category
