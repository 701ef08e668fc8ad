-- The newest active version of each location document.
SELECT * EXCLUDE (age) FROM ${shared/location_winners}
