-- Every residence with its micromarket.
SELECT residences.*, micromarket_name, city_id
FROM residences LEFT JOIN micromarkets ON uuid = micromarket_id
