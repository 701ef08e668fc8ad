-- Published residence places that are live now but not in the merged master.
WITH last_changes AS (
    SELECT residence_name AS location_name, op, change_id FROM residence_changes
    WHERE op IN ('UPSERT', 'DELETE')
    QUALIFY row_number() OVER (
        PARTITION BY residence_name ORDER BY changed_at DESC, change_id DESC
    ) = 1
)
SELECT location_name, name, if(op = 'DELETE', 'deleted', 'not_live') AS reason, change_id
FROM ${shared/published_places} JOIN last_changes USING (location_name)
WHERE location_type = 'Residence' AND location_name IN (
    SELECT residence_name FROM ${live_property_report}
    EXCEPT
    SELECT residence_name FROM ${live_property_report_incremental}
)
