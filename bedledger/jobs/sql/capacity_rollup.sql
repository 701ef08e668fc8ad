-- Totals of the live-property report per micromarket, per city and overall.
SELECT ['micromarket', 'city', 'total'][1 + grouping(micromarket_id) + grouping(city_name)] AS grain,
    city_name, micromarket_id, micromarket_name, count(*) AS properties,
    coalesce(sum(room_count), 0)::BIGINT AS rooms, coalesce(sum(bed_count), 0)::BIGINT AS beds
FROM ${live_property_report}
GROUP BY GROUPING SETS ((city_name, micromarket_id, micromarket_name), (city_name), ())
