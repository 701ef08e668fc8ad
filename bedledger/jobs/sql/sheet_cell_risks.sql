-- Cells of the two reports that a spreadsheet would not show as they are.
WITH cells AS (
    SELECT 'allocation' AS report, column_name, cell
    FROM ${allocation_report} UNPIVOT (cell FOR column_name IN (
        uuid, scc_name, location_type, location_name, booking_type,
        s21, scholar, working_professional, hydra, coaching
    ))
    UNION ALL
    SELECT 'live_properties', column_name, cell
    FROM ${live_property_report}
    UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (room_count, bed_count))))
),
risks AS (
    SELECT *, unnest([
        CASE WHEN cell[1] IN ('=', '+', '@') OR (cell[1] = '-' AND trim(cell[2:], '0123456789.') <> '')
            THEN 'formula' END,
        CASE WHEN trim(cell, '0123456789') = '' AND (cell LIKE '0_%' OR length(cell) > 15)
            THEN 'lossy_number' END,
        CASE WHEN length(cell) > 32767 THEN 'too_long' END,
        CASE WHEN regexp_matches(cell, '[\r\n]') THEN 'line_break' END,
        CASE WHEN regexp_matches(cell[1] || cell[-1], '[\pZ\t-\r\x1c-\x1f\x{85}]')
            THEN 'hidden_padding' END
    ]) AS risk
    FROM cells
)
SELECT report, column_name, risk, count(*) AS cell_count, min(cell) AS example
FROM risks
WHERE risk IS NOT NULL
GROUP BY ALL
