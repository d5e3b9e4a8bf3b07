WITH added AS (
    SELECT source, unnest(json_transform(record, '{
        "user_id": "VARCHAR", "business_id": "VARCHAR", "useful": "BIGINT", "funny": "BIGINT",
        "cool": "BIGINT", "likes": "BIGINT"}'))
    FROM (${accepted_lines}) WHERE source IN ('review', 'tip')
), all_reviews AS (
    FROM reviews UNION ALL BY NAME SELECT * EXCLUDE (likes) FROM added WHERE source = 'review'
), all_tips AS (
    FROM tips UNION ALL BY NAME SELECT user_id, business_id, likes FROM added WHERE source = 'tip'
), targets AS (WITH reviews AS (FROM all_reviews), tips AS (FROM all_tips) ${interaction_targets})
SELECT *, EXISTS (FROM added a WHERE a.user_id = t.user_id AND a.business_id = t.business_id)
              AS touched
FROM targets t
