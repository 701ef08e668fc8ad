-- The percentages of every version, plain and gated on its booking labels.
SELECT id, scholar_pct, wp_pct, hydra_pct, coaching_pct,
    s21, scholar, working_professional, hydra, coaching
FROM ${shared/report_cells}
