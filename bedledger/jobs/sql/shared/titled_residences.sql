-- Every residence with its title-cased category and whether it is live.
SELECT *,
    CASE WHEN residence_category IS NOT NULL THEN coalesce(array_to_string(list_transform(
        regexp_extract_all(residence_category, '[\pL\pN]+|[^\pL\pN]+'),
        lambda run: if(regexp_matches(run, '^[\pL\pN]'), upper(run[1]) || lower(run[2:]), run)
    ), ''), '') END AS title,
    coalesce(residence_name NOT LIKE '%Dropped%' AND core_residence_name NOT LIKE '%Dropped', false)
        AS live
FROM residences
