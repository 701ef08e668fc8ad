-- Only the rows of the second refresh remain.
SELECT * FROM ${filter_conjunction}
