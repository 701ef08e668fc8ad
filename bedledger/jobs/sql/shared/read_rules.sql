-- Every rule version with what its documents say and how far it gets towards the report.
WITH documents AS ${shared/documents}
SELECT r.*, t.first_label AS location_type,
    l.labels AS location_labels, l.text AS location_text, l.pieces, l.places,
    b.labels AS booking_labels, b.text AS booking_type,
    coalesce(r.entitytypeenum = 'ACTIVE', false) AS active,
    c.age IS NOT NULL AS is_current,
    coalesce(NOT c.denied, false) AS published
FROM ${shared/ordered_rules} AS r
JOIN documents AS l ON l.document IS NOT DISTINCT FROM r.location
JOIN documents AS t ON t.document IS NOT DISTINCT FROM r.locationtype
JOIN documents AS b ON b.document IS NOT DISTINCT FROM r.bookingtype
LEFT JOIN ${shared/current} AS c ON c.age = r.age
