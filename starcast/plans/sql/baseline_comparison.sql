WITH figures AS (
    SELECT true_star, prediction, avg(true_star) OVER () AS g, coalesce(stars, g) AS b,
           coalesce(average_stars, g) AS a
    FROM (${scored_ratings})
    LEFT JOIN businesses USING (business_id) LEFT JOIN user_profiles USING (user_id)
), misses AS (
    SELECT i, least(greatest([g, b, a, a + b - g, prediction][i], 1), 5) - true_star AS miss
    FROM range(1, 6) places(i) LEFT JOIN figures ON true
)
SELECT ['global_mean', 'business_stars', 'user_average', 'additive', 'model'][i] AS predictor,
       count(miss) AS rating_count, sqrt(avg(miss ^ 2)) AS rmse, avg(abs(miss)) AS mae
FROM misses GROUP BY i
