-- Every residence with its micromarket and city.
SELECT * EXCLUDE (city_id, uuid) FROM ${join_left_lookup} LEFT JOIN cities ON uuid = city_id
