-- Each distinct upsert as rows of the live-property report.
WITH residences AS (SELECT DISTINCT * FROM residence_changes WHERE op = 'UPSERT')
SELECT change_id, changed_at, residence_name, core_residence_name, title AS residence_category,
    estate_gender AS gender, room_count, bed_count, micromarket_name, micromarket_id, city_name
FROM ${shared/located_residences}
