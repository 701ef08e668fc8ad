-- Places of active versions that no published rule has.
SELECT location_name, if(bool_or(is_current), 'denied', 'superseded') AS reason,
    count(*) AS active_rows, max(updatedat) AS last_updatedat
FROM (SELECT *, unnest(places) AS location_name FROM ${shared/read_rules} WHERE active)
GROUP BY location_name
HAVING NOT bool_or(published)
