-- The newest version per location, and of those the newest per name.
SELECT * EXCLUDE (age, denied) FROM ${shared/current}
