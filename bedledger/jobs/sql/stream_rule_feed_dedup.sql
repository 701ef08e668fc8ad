-- The distinct rule versions among the accepted lines.
SELECT DISTINCT * EXCLUDE (line_id, reject_reason) FROM ${rule_feed_load}
WHERE reject_reason IS NULL
