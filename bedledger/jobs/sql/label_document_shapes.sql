-- How often each JSON shape occurs in each document column.
WITH cells AS (
    SELECT unnest(['location', 'locationtype', 'bookingtype']) AS column_name,
        unnest([location, locationtype, bookingtype]) AS cell
    FROM allocation_rules
),
typed AS (
    SELECT *, CASE WHEN json_valid(document) THEN json_type(document) END AS kind,
        CASE WHEN json_valid(document) THEN list_distinct(json_type(document, '$[*]')) END AS inside
    FROM ${shared/documents}
)
SELECT column_name, CASE
        WHEN cell IS NULL THEN 'missing'
        WHEN kind IS NULL THEN 'malformed'
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind = 'OBJECT' THEN 'object'
        WHEN kind <> 'ARRAY' THEN 'scalar'
        WHEN inside = [] THEN 'empty_array'
        WHEN inside = ['OBJECT'] THEN 'object_array'
        WHEN inside = ['VARCHAR'] THEN 'string_array'
        ELSE 'mixed_array'
    END AS shape,
    count(*) AS row_count, sum(len(labels))::BIGINT AS label_count,
    max(len(labels))::INT AS max_labels, max(length(cell))::INT AS max_length
FROM cells JOIN typed ON cell IS NOT DISTINCT FROM document
GROUP BY ALL
