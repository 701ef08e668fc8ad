-- Every rule version with its place in the order from newest (1) to oldest.
SELECT *, row_number() OVER (
    ORDER BY updatedat DESC NULLS FIRST, id DESC NULLS LAST, name DESC NULLS LAST,
        entitytypeenum DESC NULLS LAST, location DESC NULLS LAST,
        locationtype DESC NULLS LAST, bookingtype DESC NULLS LAST,
        scholardistributionpercentage DESC NULLS LAST,
        professionaldistributionpercentage DESC NULLS LAST,
        hydradistributionpercentage DESC NULLS LAST,
        coachingdistributionpercentage DESC NULLS LAST
) AS age
FROM allocation_rules
