-- City totals of the master as merged up to each day of the change feed.
WITH days AS (SELECT DISTINCT changed_at::DATE AS report_day FROM residence_changes),
deciding AS (
    SELECT * FROM days, residence_changes
    WHERE changed_at::DATE <= report_day AND op IN ('UPSERT', 'DELETE')
        AND residence_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY report_day, residence_name ORDER BY changed_at DESC, change_id DESC
    ) = 1
),
masters AS (
    SELECT * FROM (FROM days, residences) ANTI JOIN deciding USING (report_day, residence_name)
    UNION ALL
    SELECT * EXCLUDE (change_id, changed_at, op) FROM deciding WHERE op = 'UPSERT'
)
SELECT report_day, city_name, count(*) AS properties,
    coalesce(sum(room_count), 0)::BIGINT AS rooms, coalesce(sum(bed_count), 0)::BIGINT AS beds
FROM (WITH residences AS (FROM masters) FROM ${shared/located_residences})
GROUP BY report_day, city_name
