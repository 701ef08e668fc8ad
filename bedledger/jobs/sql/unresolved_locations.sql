-- Published locations that match no live entry of the property master.
SELECT location_type, location_name, CASE
        WHEN coalesce(location_type, '') NOT IN ('City', 'Micromarket', 'Residence')
            THEN 'unknown_type'
        WHEN location_type = 'Residence'
            AND location_name IN (SELECT residence_name FROM residences) THEN 'not_live'
        ELSE 'unknown_name'
    END AS reason,
    count(DISTINCT [scc_name]) AS rule_count
FROM ${shared/published_places}
ANTI JOIN (
    SELECT 'City' AS location_type, city_name AS location_name FROM cities
    UNION SELECT 'Micromarket', micromarket_name FROM micromarkets
    UNION SELECT 'Residence', residence_name FROM ${live_property_report}
) USING (location_type, location_name)
GROUP BY location_type, location_name
