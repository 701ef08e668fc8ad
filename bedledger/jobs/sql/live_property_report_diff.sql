-- Rows that come a different number of times before and after the changes.
SELECT * EXCLUDE (is_new), count(*) FILTER (NOT is_new) AS old_count,
    count(*) FILTER (is_new) AS new_count
FROM (
    SELECT *, false AS is_new FROM ${live_property_report}
    UNION ALL
    SELECT *, true FROM ${live_property_report_incremental}
)
GROUP BY ALL
HAVING old_count <> new_count
