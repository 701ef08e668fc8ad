-- Decoded rule versions with their labels, and their lists in a form that sorts nulls lowest.
WITH keyed AS (
    SELECT *, list_transform([location, locationtype, bookingtype], lambda document: {
        'present': document IS NOT NULL,
        'options': list_transform(coalesce(document, []), lambda option: [
            (option IS NOT NULL)::VARCHAR,
            coalesce('=' || option.label, ''),
            coalesce('=' || option.value, '')
        ])
    }) AS sortable,
    list_transform([location, bookingtype], lambda document: list_filter(
        list_transform(coalesce(document, []), lambda option: option.label),
        lambda label: label IS NOT NULL
    )) AS labels
    FROM decoded_rules
)
SELECT *, locationtype[1].label AS location_type,
    labels[1] AS location_labels, coalesce(array_to_string(labels[1], ', '), '') AS location_text,
    labels[2] AS booking_labels, coalesce(array_to_string(labels[2], ', '), '') AS booking_type
FROM keyed
