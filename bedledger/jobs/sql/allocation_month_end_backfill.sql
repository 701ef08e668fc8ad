-- The allocation report over the versions saved by the end of each month.
WITH versions AS ${shared/report_cells},
months AS (
    SELECT DISTINCT date_trunc('month', updatedat)::DATE AS report_month
    FROM allocation_rules WHERE updatedat IS NOT NULL
),
winners AS (
    SELECT report_month, min(age) AS age
    FROM months, versions
    WHERE active AND (updatedat IS NULL OR updatedat < report_month + INTERVAL 1 MONTH)
    GROUP BY report_month, location
),
current AS (
    SELECT report_month, min(age) AS age
    FROM winners JOIN versions USING (age)
    GROUP BY report_month, name
)
SELECT report_month, uuid, scc_name, scholar_pct, wp_pct, hydra_pct, coaching_pct, location_type,
    unnest(location_names) AS location_name, booking_type,
    s21, scholar, working_professional, hydra, coaching
FROM current JOIN versions USING (age) ANTI JOIN denylist USING (name)
