-- The allocation report before and after the feed, paired by name and location.
WITH old AS (SELECT DISTINCT *, true AS present FROM ${allocation_report}),
new AS (SELECT DISTINCT *, true AS present FROM ${allocation_report_incremental})
SELECT coalesce(o.scc_name, n.scc_name) AS scc_name,
    coalesce(o.location_name, n.location_name) AS location_name,
    CASE WHEN o.present IS NULL THEN 'added' WHEN n.present IS NULL THEN 'removed'
        ELSE 'changed' END AS difference,
    o.uuid AS old_uuid, n.uuid AS new_uuid
FROM old AS o
FULL JOIN new AS n
    ON o.scc_name IS NOT DISTINCT FROM n.scc_name AND o.location_name = n.location_name
WHERE struct_update(o, uuid := '') IS DISTINCT FROM struct_update(n, uuid := '')
