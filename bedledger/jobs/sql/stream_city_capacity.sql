-- City totals of the live-property report over the merged master.
SELECT city_name, count(*) AS properties,
    coalesce(sum(room_count), 0)::BIGINT AS rooms, coalesce(sum(bed_count), 0)::BIGINT AS beds
FROM ${live_property_report_incremental}
GROUP BY city_name
