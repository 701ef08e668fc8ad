-- Every state of every residence, with the period in which the master held it.
WITH changes AS (
    SELECT * FROM residence_changes
    WHERE op IN ('UPSERT', 'DELETE') AND residence_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY residence_name, changed_at ORDER BY change_id DESC) = 1
),
states AS (
    SELECT *, NULL::BIGINT AS change_id, NULL::TIMESTAMP AS valid_from FROM residences
    UNION ALL
    SELECT * EXCLUDE (change_id, changed_at, op), change_id, changed_at
    FROM changes WHERE op = 'UPSERT'
)
SELECT *, (
    SELECT min(changed_at) FROM changes
    WHERE changes.residence_name = states.residence_name
        AND (valid_from IS NULL OR changed_at > valid_from)
) AS valid_to
FROM states
