-- The live residences with every column of the micromarket and city rows that they match.
SELECT r.*, m.uuid AS matched_micromarket, m.micromarket_name, m.city_id, c.city_name
FROM ${shared/titled_residences} AS r
LEFT JOIN micromarkets AS m ON m.uuid = r.micromarket_id
LEFT JOIN cities AS c ON c.uuid = m.city_id
WHERE r.live
