WITH pairs AS (FROM score_requests)
SELECT request_id, user_id, business_id, prediction FROM (${scored_pairs})
