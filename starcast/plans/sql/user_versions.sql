-- The user features of every sound user line.
SELECT user_id, ${user_feature_columns}, line_id, exported_at, is_latest
FROM (
    SELECT line_id, exported_at, is_latest, unnest(json_transform(record, '{
        "user_id": "VARCHAR", "average_stars": "DOUBLE", "friends": "VARCHAR", "elite": "VARCHAR",
        "review_count": "BIGINT", "useful": "BIGINT", "funny": "BIGINT", "cool": "BIGINT",
        "fans": "BIGINT", "compliment_hot": "BIGINT", "compliment_more": "BIGINT",
        "compliment_profile": "BIGINT", "compliment_cute": "BIGINT", "compliment_list": "BIGINT",
        "compliment_note": "BIGINT", "compliment_plain": "BIGINT", "compliment_cool": "BIGINT",
        "compliment_funny": "BIGINT", "compliment_writer": "BIGINT",
        "compliment_photos": "BIGINT"}'))
    FROM (${accepted_lines}) WHERE source = 'user'
)
