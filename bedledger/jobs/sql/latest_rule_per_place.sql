-- The newest active, permitted version that names each place.
SELECT location_type, location_name, id, name, updatedat,
    scholardistributionpercentage, professionaldistributionpercentage,
    hydradistributionpercentage, coachingdistributionpercentage
FROM (SELECT *, unnest(places) AS location_name FROM ${shared/read_rules} WHERE active)
ANTI JOIN denylist USING (name)
QUALIFY age = min(age) OVER (PARTITION BY location_type, location_name)
