-- Locations under two or more published rules.
SELECT location_type, location_name, count(DISTINCT [scc_name]) AS rule_count,
    count(DISTINCT [scholar_pct, wp_pct, hydra_pct, coaching_pct]) AS split_count,
    first(scc_name ORDER BY age) AS newest_rule
FROM ${shared/published_places}
GROUP BY location_type, location_name
HAVING rule_count >= 2
