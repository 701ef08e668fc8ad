-- Use of each booking label by the distinct active versions of each month.
WITH versions AS (
    SELECT *, date_trunc('month', updatedat)::DATE AS edit_month,
        count(*) OVER (PARTITION BY edit_month) AS month_rows
    FROM (SELECT DISTINCT * EXCLUDE (age, is_current, published) FROM ${shared/read_rules})
    WHERE active
)
SELECT edit_month, booking_label, count(*) AS rule_rows, count(DISTINCT name) AS name_count,
    count(*) / any_value(month_rows) AS month_share,
    avg(CASE booking_label
        WHEN 'Scholar' THEN scholardistributionpercentage
        WHEN 'Working Professional' THEN professionaldistributionpercentage
        WHEN 'Hydra' THEN hydradistributionpercentage
        WHEN 'Coaching' THEN coachingdistributionpercentage
    END) AS mean_percentage
FROM (SELECT *, unnest(list_distinct(booking_labels)) AS booking_label FROM versions)
GROUP BY edit_month, booking_label
