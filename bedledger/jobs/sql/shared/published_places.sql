-- One row per published rule and distinct place.
SELECT *, unnest(places) AS location_name FROM ${shared/report_cells} WHERE published
