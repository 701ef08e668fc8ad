-- Why each version is or is not in the allocation report.
WITH ordered AS ${shared/ordered_rules},
by_location AS (
    SELECT *, min({'age': age, 'id': id, 'name': name}) OVER (PARTITION BY location) AS winner
    FROM ordered WHERE entitytypeenum = 'ACTIVE'
),
by_name AS (
    SELECT * REPLACE (min(winner) OVER (PARTITION BY name) AS winner)
    FROM by_location WHERE age = by_location.winner.age
)
SELECT id, name, updatedat, 'lost_location' AS fate, winner.id AS winner_id,
    winner.name AS winner_name
FROM by_location WHERE age <> winner.age
UNION ALL
SELECT id, name, updatedat, 'lost_name', winner.id, winner.name FROM by_name WHERE age <> winner.age
UNION ALL
SELECT id, name, updatedat, if(denied, 'denied', 'published'), NULL, NULL FROM ${shared/current}
UNION ALL
SELECT id, name, updatedat, 'inactive', NULL, NULL
FROM ordered WHERE entitytypeenum IS DISTINCT FROM 'ACTIVE'
