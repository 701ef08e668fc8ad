-- What each distinct label document says. The null document is always among them.
WITH texts AS (
    SELECT location AS document FROM allocation_rules
    UNION SELECT locationtype FROM allocation_rules
    UNION SELECT bookingtype FROM allocation_rules
    UNION SELECT NULL
),
nodes AS (
    SELECT document, node.id, node.fullkey, node.value ->> '$' AS as_text,
        CASE node.atom::VARCHAR WHEN 'true' THEN 'True' WHEN 'false' THEN 'False'
            ELSE as_text END AS label
    FROM texts, json_tree(CASE WHEN json_valid(document) THEN document END) AS node
    WHERE (node.type = 'VARCHAR' AND regexp_full_match(node.fullkey, '\$(\[\d+\])*'))
        OR (node.type <> 'NULL' AND regexp_full_match(node.fullkey, '\$(\[\d+\])*\.label'))
),
labelled AS (
    SELECT document,
        coalesce(list(label ORDER BY id) FILTER (label IS NOT NULL), []) AS labels,
        max(as_text) FILTER (fullkey = '$[0].label') AS first_label
    FROM texts LEFT JOIN nodes USING (document)
    GROUP BY document
),
joined AS (SELECT *, coalesce(array_to_string(labels, ', '), '') AS text FROM labelled),
cut AS (
    SELECT *, list_filter(
        list_transform(string_split(text, ','), lambda piece: regexp_replace(
            piece, '^[\pZ\t-\r\x1c-\x1f\x{85}]+|[\pZ\t-\r\x1c-\x1f\x{85}]+$', '', 'g')),
        lambda piece: piece <> '') AS pieces
    FROM joined
)
SELECT *, list_sort(list_distinct(pieces)) AS places FROM cut
