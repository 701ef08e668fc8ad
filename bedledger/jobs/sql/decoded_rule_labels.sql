-- The labels in the nested documents of every decoded version.
SELECT id, location_type, location_labels, location_text, booking_labels, booking_type
FROM ${shared/decoded_cells}
