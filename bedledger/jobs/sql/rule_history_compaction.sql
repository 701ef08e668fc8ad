-- Every version in the history or the feed once, with the month in which it was saved.
SELECT DISTINCT date_trunc('month', updatedat)::DATE AS edit_month, * FROM ${shared/rules_with_feed}
