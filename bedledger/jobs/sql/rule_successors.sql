-- Each name followed from successor to successor, one step at a time.
WITH RECURSIVE links AS (
    SELECT own.name, nullif(holder.name, own.name) AS successor
    FROM ${latest_rule_per_name} AS own
    JOIN ${latest_rule_per_location} AS holder ON holder.location IS NOT DISTINCT FROM own.location
    WHERE own.name IS NOT NULL
),
followed AS (
    SELECT name, successor, name AS final_name, 0 AS hops FROM links WHERE successor IS NULL
    UNION ALL
    SELECT links.name, links.successor, final_name, hops + 1
    FROM links JOIN followed ON followed.name = links.successor
)
SELECT * FROM followed
