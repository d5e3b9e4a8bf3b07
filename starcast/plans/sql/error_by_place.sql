WITH placed AS (FROM (${scored_ratings}) LEFT JOIN businesses USING (business_id)),
levels AS (
    SELECT 'business' AS level, state, city, business_id, miss FROM placed
    UNION ALL SELECT 'city', state, city, NULL, miss FROM placed
    UNION ALL SELECT 'state', state, NULL, NULL, miss FROM placed
    UNION ALL SELECT 'total', NULL, NULL, NULL, miss FROM placed
)
SELECT level, state, city, business_id, count(*) AS rating_count, sqrt(avg(miss ^ 2)) AS rmse
FROM levels GROUP BY ALL
