-- The published columns of every version under their spreadsheet headings.
SELECT uuid, scc_name, scholar_pct AS "scholar%", wp_pct AS "wp%", hydra_pct AS "hydra%",
    coaching_pct AS "coaching%"
FROM ${shared/report_cells}
