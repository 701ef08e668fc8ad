-- The places with at least a thousandth of all mentions.
SELECT location_name, count(*) AS mentions, (sum(count(*)) OVER ())::BIGINT AS total_mentions
FROM (SELECT unnest(places) AS location_name FROM ${shared/read_rules})
GROUP BY location_name
QUALIFY mentions * 1000 >= total_mentions
