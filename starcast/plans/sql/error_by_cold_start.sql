WITH marked AS (
    SELECT miss, user_id IN (SELECT user_id FROM user_profiles) AS user_known,
           business_id IN (SELECT business_id FROM businesses) AS business_known
    FROM (${scored_ratings})
)
SELECT user_known, business_known, count(miss) AS rating_count, sqrt(avg(miss ^ 2)) AS rmse,
       avg(abs(miss)) AS mae, avg(miss) AS mean_error
FROM (VALUES (true, true), (true, false), (false, true), (false, false))
     cases(user_known, business_known)
LEFT JOIN marked USING (user_known, business_known)
GROUP BY ALL
