-- The location labels of every decoded version.
SELECT id, location_labels FROM ${shared/decoded_cells}
