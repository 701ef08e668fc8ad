-- Connected groups of rules, by passing the least name along shared places until nothing changes.
WITH RECURSIVE named AS (
    SELECT name, places FROM ${shared/read_rules} WHERE published AND name IS NOT NULL
),
mentions AS (SELECT name, unnest(places) AS place FROM named),
groups(name, group_name) USING KEY (name) AS (
    SELECT name, name FROM named
    UNION ALL
    SELECT mentions.name, min(offer)
    FROM (
        SELECT place, min(group_name) AS offer FROM groups JOIN mentions USING (name) GROUP BY place
    )
    JOIN mentions USING (place)
    JOIN recurring.groups AS so_far ON so_far.name = mentions.name
    WHERE offer < so_far.group_name
    GROUP BY mentions.name
)
SELECT name, group_name, group_size, place_count
FROM groups
JOIN (
    SELECT group_name, count(DISTINCT name) AS group_size, count(DISTINCT place) AS place_count
    FROM groups LEFT JOIN mentions USING (name)
    GROUP BY group_name
) USING (group_name)
