WITH cases AS (
    SELECT feature_group, low, high FROM (${input_groups}) UNION ALL SELECT 'none', 0, 0
), pairs AS (${labelled_ratings}),
profiled AS (
    SELECT * REPLACE ([if(i + 4 BETWEEN low AND high, NULL, p) FOR p, i IN profile] AS profile)
    FROM (${pair_profiles}), cases
), inputs AS (
    SELECT * REPLACE ([if(low = 1, NULL, e) FOR e IN estimates] AS estimates) FROM (${pair_inputs})
), compared AS (
    SELECT *, max(prediction) FILTER (feature_group = 'none')
              OVER (PARTITION BY user_id, business_id) AS unchanged
    FROM (${pair_scores})
)
SELECT feature_group, count(true_star) AS rating_count,
       sqrt(avg((prediction - true_star) ^ 2)) AS rmse,
       avg(abs(prediction - unchanged)) AS mean_shift
FROM cases LEFT JOIN compared USING (feature_group) GROUP BY feature_group
