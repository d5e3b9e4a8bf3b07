WITH pairs AS (FROM score_requests), profiled AS (${pair_profiles}),
means AS (
    SELECT user_id, business_id,
           [avg(useful_review), avg(funny_review), avg(cool_review), avg(likes)] AS seen
    FROM (${interaction_targets}) GROUP BY ALL
)
SELECT request_id, user_id, business_id, seen IS NOT NULL AS observed,
       coalesce(seen, estimates)[1] AS useful_review, coalesce(seen, estimates)[2] AS funny_review,
       coalesce(seen, estimates)[3] AS cool_review, coalesce(seen, estimates)[4] AS likes
FROM (${pair_inputs}) LEFT JOIN means USING (user_id, business_id)
