-- Lines of the feed per hour of arrival.
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS line_count,
    count(reject_reason) AS rejected_count,
    count(*) FILTER (reject_reason IS NULL AND updatedat IS NULL) AS undated_count,
    count(*) FILTER (updatedat < received_at - INTERVAL 24 HOUR) AS late_count
FROM rule_feed JOIN ${rule_feed_load} USING (line_id)
GROUP BY hour_start
