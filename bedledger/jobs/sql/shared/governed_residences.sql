-- Each row of the live-property report with its most specific rule.
WITH homes AS MATERIALIZED (SELECT *, row_number() OVER () AS home FROM ${live_property_report}),
wishes AS (
    SELECT home, unnest([1, 2, 3]) AS preference,
        unnest(['Residence', 'Micromarket', 'City']) AS location_type,
        unnest([residence_name, micromarket_name, city_name]) AS location_name
    FROM homes
),
chosen AS (
    SELECT * FROM wishes JOIN ${shared/published_places} USING (location_type, location_name)
    QUALIFY row_number() OVER (PARTITION BY home ORDER BY preference, age) = 1
)
SELECT * FROM homes LEFT JOIN chosen USING (home)
