-- Each line of the feed with its reason for rejection, or else its rule columns.
WITH lines AS (
    SELECT line_id, CASE WHEN json_valid(payload) THEN
        CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS body
    FROM rule_feed
),
members AS (
    SELECT line_id, member.key, member.type, member.value ->> '$' AS text
    FROM lines, json_each(body) AS member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY line_id, member.key)
),
gathered AS (
    SELECT line_id, map(list(key), list(text)) AS fields,
        bool_or(CASE
            WHEN key IN ('id', 'name', 'entitytypeenum', 'updatedat',
                'location', 'locationtype', 'bookingtype')
                THEN type NOT IN ('NULL', 'VARCHAR')
            WHEN key IN ('scholardistributionpercentage', 'professionaldistributionpercentage',
                'hydradistributionpercentage', 'coachingdistributionpercentage')
                THEN type NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
        END) AS mistyped
    FROM members
    GROUP BY line_id
),
judged AS (
    SELECT line_id, fields, CASE
        WHEN body IS NULL THEN 'malformed'
        WHEN mistyped THEN 'wrong_type'
        WHEN coalesce(fields['id'], '') = '' THEN 'no_id'
        WHEN fields['updatedat'] IS NOT NULL AND NOT (
            regexp_full_match(fields['updatedat'],
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            AND coalesce(year(try_cast(fields['updatedat'] AS TIMESTAMP)) > 0, false)
        ) THEN 'bad_time'
    END AS reject_reason
    FROM lines LEFT JOIN gathered USING (line_id)
)
SELECT line_id, reject_reason, kept['id'] AS id, kept['name'] AS name,
    kept['entitytypeenum'] AS entitytypeenum, kept['updatedat']::TIMESTAMP AS updatedat,
    kept['location'] AS location, kept['locationtype'] AS locationtype,
    kept['bookingtype'] AS bookingtype,
    kept['scholardistributionpercentage']::DOUBLE AS scholardistributionpercentage,
    kept['professionaldistributionpercentage']::DOUBLE AS professionaldistributionpercentage,
    kept['hydradistributionpercentage']::DOUBLE AS hydradistributionpercentage,
    kept['coachingdistributionpercentage']::DOUBLE AS coachingdistributionpercentage
FROM (SELECT *, CASE WHEN reject_reason IS NULL THEN fields END AS kept FROM judged)
