-- The full-share cell of every version.
SELECT id, s21 FROM ${shared/report_cells}
