-- The period in which each version was the latest of its name.
SELECT name, row_number() OVER in_time AS version_number, id, updatedat AS valid_from,
    lead(updatedat) OVER in_time AS valid_to,
    scholardistributionpercentage, professionaldistributionpercentage,
    hydradistributionpercentage, coachingdistributionpercentage
FROM ${shared/timeline}
WINDOW in_time AS (PARTITION BY name ORDER BY updatedat)
