-- The rule history together with the accepted lines of the feed.
SELECT * FROM allocation_rules
UNION ALL
SELECT * EXCLUDE (line_id, reject_reason) FROM ${rule_feed_load} WHERE reject_reason IS NULL
