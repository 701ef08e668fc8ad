-- The live-property report over the merged master.
WITH merged AS ${residence_master_merge}
SELECT * FROM (WITH residences AS (FROM merged) FROM ${live_property_report})
