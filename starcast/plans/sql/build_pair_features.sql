WITH pairs AS (FROM score_requests), profiled AS (${pair_profiles})
SELECT request_id, user_id, business_id,
       estimates[1] AS useful_review, estimates[2] AS funny_review, estimates[3] AS cool_review,
       estimates[4] AS likes, ${profile_columns}
FROM (${pair_inputs})
