-- The current decoded rules, written back as JSON text and reported like any others.
WITH ordered AS (
    SELECT *, row_number() OVER (
        ORDER BY updatedat DESC NULLS FIRST, id DESC NULLS LAST, name DESC NULLS LAST, sortable DESC,
            scholardistributionpercentage DESC NULLS LAST,
            professionaldistributionpercentage DESC NULLS LAST,
            hydradistributionpercentage DESC NULLS LAST,
            coachingdistributionpercentage DESC NULLS LAST
    ) AS age
    FROM ${shared/decoded_cells}
    WHERE entitytypeenum = 'ACTIVE'
),
winners AS (SELECT * FROM ordered QUALIFY age = min(age) OVER (PARTITION BY sortable[1])),
allocation_rules AS (
    SELECT id, name, entitytypeenum, updatedat, to_json(location)::VARCHAR AS location,
        to_json(locationtype)::VARCHAR AS locationtype, to_json(bookingtype)::VARCHAR AS bookingtype,
        scholardistributionpercentage, professionaldistributionpercentage,
        hydradistributionpercentage, coachingdistributionpercentage
    FROM winners
    QUALIFY age = min(age) OVER (PARTITION BY name)
)
SELECT * FROM ${allocation_report}
