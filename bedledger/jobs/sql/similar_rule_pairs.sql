-- All pairs of named published rules with a Jaccard similarity of at least 0.8.
WITH mentions AS (SELECT name, location_name, len(places) AS size FROM ${shared/published_places})
SELECT a.name AS name_a, b.name AS name_b, count(*)::INT AS shared_places,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM mentions AS a JOIN mentions AS b ON a.location_name = b.location_name AND a.name < b.name
GROUP BY a.name, b.name, a.size, b.size
HAVING similarity >= 0.8
