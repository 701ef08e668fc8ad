-- The allocation report over the history and the accepted feed lines together.
WITH everything AS ${shared/rules_with_feed}
SELECT * FROM (WITH allocation_rules AS (FROM everything) FROM ${allocation_report})
