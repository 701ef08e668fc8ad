-- Every name of a residence, with the names that renames connect it to and its latest rename.
WITH RECURSIVE periods AS (
    SELECT residence_name AS name, valid_from, valid_to,
        to_json([core_residence_name, residence_category, estate_gender, room_count::VARCHAR,
            bed_count::VARCHAR, micromarket_id])::VARCHAR AS traits
    FROM ${residence_history} WHERE residence_name IS NOT NULL
),
deletes AS (
    SELECT residence_name AS name, changed_at AS valid_to FROM residence_changes
    WHERE op IN ('UPSERT', 'DELETE')
    GROUP BY ALL HAVING arg_max(op, change_id) = 'DELETE'
),
fits AS (
    SELECT DISTINCT ended.name, begun.name AS renamed_to, ended.valid_to AS renamed_at
    FROM (FROM periods SEMI JOIN deletes USING (name, valid_to)) AS ended
    JOIN periods AS begun ON begun.valid_from = ended.valid_to AND begun.traits = ended.traits
),
renames AS (
    FROM fits
    QUALIFY count(*) OVER (PARTITION BY name, renamed_at) = 1
        AND count(*) OVER (PARTITION BY renamed_to, renamed_at) = 1
),
links AS (SELECT name, renamed_to AS other FROM renames UNION SELECT renamed_to, name FROM renames),
connected(name, other) AS (
    SELECT DISTINCT name, name FROM periods
    UNION
    SELECT connected.name, links.other FROM connected JOIN links ON links.name = connected.other
),
identities AS (
    SELECT connected.name, first(other ORDER BY valid_from NULLS FIRST, other) AS first_name,
        count(DISTINCT other) AS name_count
    FROM connected JOIN periods ON periods.name = connected.other
    GROUP BY connected.name
)
SELECT name AS residence_name, first_name, name_count, renamed_to, renamed_at
FROM identities
LEFT JOIN (
    FROM renames QUALIFY row_number() OVER (PARTITION BY name ORDER BY renamed_at DESC) = 1
) USING (name)
