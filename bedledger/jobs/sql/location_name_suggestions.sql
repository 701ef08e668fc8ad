-- The nearest master name within two edits, by comparing all pairs. DuckDB's levenshtein counts
-- bytes, so it only narrows the pairs down; those left are measured again with each character
-- replaced by one byte.
WITH sought AS (
    SELECT location_type, location_name FROM ${unresolved_locations} WHERE reason = 'unknown_name'
),
known AS (
    SELECT 'City' AS location_type, city_name AS suggestion FROM cities
    UNION SELECT 'Micromarket', micromarket_name FROM micromarkets
    UNION SELECT 'Residence', residence_name FROM residences
),
near AS (
    SELECT *, string_split(lower(location_name), '') AS a, string_split(lower(suggestion), '') AS b,
        list_distinct(a || b) AS alphabet
    FROM sought JOIN known USING (location_type)
    WHERE CASE WHEN abs(length(lower(location_name)) - length(lower(suggestion))) <= 2
        THEN levenshtein(lower(location_name), lower(suggestion)) <= 8 END
),
recoded AS (
    SELECT *, list_transform([a, b], lambda text: array_to_string(list_transform(
        text, lambda c: if(c = '', '', chr(list_position(alphabet, c)))
    ), '')) AS bytes
    FROM near
),
best AS (
    SELECT location_type, location_name, suggestion, levenshtein(bytes[1], bytes[2])::INT AS distance
    FROM recoded
    WHERE distance <= 2
    QUALIFY row_number() OVER (
        PARTITION BY location_type, location_name ORDER BY distance, suggestion
    ) = 1
)
SELECT * FROM sought LEFT JOIN best USING (location_type, location_name)
