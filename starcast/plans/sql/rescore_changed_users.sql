WITH pairs AS (
    SELECT request_id, user_id, business_id, prediction AS old_prediction, line_id
    FROM (${score_pairs_frozen}) LEFT JOIN (${upsert_user_features}) USING (user_id)
)
SELECT request_id, user_id, business_id, old_prediction, prediction, line_id IS NOT NULL AS rescored
FROM (${scored_versions})
