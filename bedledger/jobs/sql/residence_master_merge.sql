-- The master after the latest upsert or delete of each name.
WITH deciding AS (
    SELECT * FROM residence_changes
    WHERE op IN ('UPSERT', 'DELETE') AND residence_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY residence_name ORDER BY changed_at DESC, change_id DESC
    ) = 1
)
SELECT * FROM residences ANTI JOIN deciding USING (residence_name)
UNION ALL
SELECT * EXCLUDE (change_id, changed_at, op) FROM deciding WHERE op = 'UPSERT'
