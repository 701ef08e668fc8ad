-- The labels in the documents of every version.
SELECT id, location_type, location_labels, location_text, booking_labels, booking_type
FROM ${shared/read_rules}
