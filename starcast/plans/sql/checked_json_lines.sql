-- The feed's JSON lines with their verdict, and as `record` if they hold one object.
WITH needed(source, kind, names) AS (VALUES
    ('business', 'id', ['business_id']), ('business', 'text', ['categories', 'state', 'city']),
    ('business', 'number', ['stars', 'latitude', 'longitude']),
    ('business', 'bigint', ['review_count']), ('business', 'int', ['is_open']),
    ('business', 'object', ['attributes']),
    ('checkin', 'id', ['business_id']), ('checkin', 'counts', ['time']),
    ('photo', 'id', ['business_id']), ('photo', 'text', ['label']),
    ('user', 'id', ['user_id']), ('user', 'text', ['friends', 'elite']),
    ('user', 'number', ['average_stars']),
    ('user', 'bigint', [
        'review_count', 'useful', 'funny', 'cool', 'fans', 'compliment_hot', 'compliment_more',
        'compliment_profile', 'compliment_cute', 'compliment_list', 'compliment_note',
        'compliment_plain', 'compliment_cool', 'compliment_funny', 'compliment_writer',
        'compliment_photos']),
    ('review', 'id', ['user_id', 'business_id']), ('review', 'text', ['text']),
    ('review', 'bigint', ['useful', 'funny', 'cool']),
    ('tip', 'id', ['user_id', 'business_id']), ('tip', 'text', ['text']),
    ('tip', 'bigint', ['likes'])
), parsed AS (
    SELECT *, CASE WHEN json_valid(line) AND starts_with(ltrim(line, E' \t\r\n'), '{')
                   THEN line::JSON END AS record
    FROM feed_lines
), fields AS (
    SELECT line_id, source, exported_at, record, kind, record -> name AS v,
           json_type(record, name) AS found
    FROM parsed JOIN (SELECT source, kind, unnest(names) AS name FROM needed) USING (source)
)
SELECT line_id, source, exported_at, record,
       CASE WHEN record IS NULL THEN 'malformed'
            WHEN bool_or(found IS NULL) THEN 'missing_key'
            WHEN bool_and(CASE
                WHEN found = 'NULL' THEN kind <> 'id'
                WHEN kind IN ('id', 'text') THEN found = 'VARCHAR'
                WHEN kind = 'number' THEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                WHEN kind = 'bigint' THEN found LIKE '%BIGINT' AND try_cast(v AS BIGINT) IS NOT NULL
                WHEN kind = 'int' THEN found LIKE '%BIGINT' AND try_cast(v AS INT) IS NOT NULL
                WHEN kind = 'object' THEN found = 'OBJECT'
                ELSE found = 'OBJECT'
                     AND len([t FOR t IN json_type(v, '$.*') IF t NOT LIKE '%BIGINT']) = 0
            END) THEN 'accepted'
            ELSE 'bad_value' END AS verdict
FROM fields GROUP BY line_id, source, exported_at, record
