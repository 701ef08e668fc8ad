-- The live residences.
SELECT * EXCLUDE (title, live) FROM ${shared/titled_residences} WHERE live
