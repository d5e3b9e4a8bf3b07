WITH pairs AS (${labelled_ratings}), profiled AS (${pair_profiles})
SELECT user_id, business_id, true_star,
       estimates[1] AS useful_review, estimates[2] AS funny_review, estimates[3] AS cool_review,
       estimates[4] AS likes, ${profile_columns}
FROM (${pair_inputs})
