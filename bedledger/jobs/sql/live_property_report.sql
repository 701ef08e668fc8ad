-- The live residences with their micromarket and city.
SELECT residence_name, core_residence_name, title AS residence_category, estate_gender AS gender,
    room_count, bed_count, micromarket_name, micromarket_id, city_name
FROM ${shared/located_residences}
