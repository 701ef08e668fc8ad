-- The scholar cell of every version.
SELECT id, scholar FROM ${shared/report_cells}
