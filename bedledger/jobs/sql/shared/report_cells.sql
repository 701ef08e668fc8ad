-- Every rule version with the cells that it has, or would have, in the allocation report.
SELECT *, id AS uuid, name AS scc_name,
    scholardistributionpercentage AS scholar_pct,
    professionaldistributionpercentage AS wp_pct,
    hydradistributionpercentage AS hydra_pct,
    coachingdistributionpercentage AS coaching_pct,
    if('S21' IN booking_labels, '100%', '-') AS s21,
    if('Scholar' IN booking_labels, scholar_pct::VARCHAR, '-') AS scholar,
    if('Working Professional' IN booking_labels, wp_pct::VARCHAR, '-') AS working_professional,
    if('Hydra' IN booking_labels, hydra_pct::VARCHAR, '-') AS hydra,
    if('Coaching' IN booking_labels, coaching_pct::VARCHAR, '-') AS coaching,
    if(pieces = [], [''], pieces) AS location_names
FROM ${shared/read_rules}
