-- Live residences whose folded name comes more than once.
SELECT lower(trim(regexp_replace(residence_name, '[\pZ\t-\r\x{85}]+', ' ', 'g'))) AS folded_name,
    count(*) AS row_count, count(DISTINCT residence) AS distinct_rows,
    count(DISTINCT micromarket_id) AS micromarket_count,
    (sum(bed_count) - max(bed_count))::BIGINT AS surplus_beds
FROM ${filter_conjunction} AS residence
GROUP BY folded_name
HAVING row_count >= 2
