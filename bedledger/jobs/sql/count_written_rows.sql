-- The number of live residences.
SELECT count(*) AS row_count FROM ${filter_conjunction}
