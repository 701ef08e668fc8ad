-- An export changes no cell.
SELECT * FROM ${allocation_report}
