WITH pairs AS (${labelled_ratings}), profiled AS (${pair_profiles}),
cells AS (
    SELECT true_star, unnest(${input_names}) AS feature, unnest(estimates || profile) AS v
    FROM (${pair_inputs})
)
SELECT feature, count(v) AS value_count, count(true_star) - count(v) AS null_count,
       min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value, stddev_pop(v) AS stddev,
       CASE WHEN min(v) < max(v) AND count(DISTINCT true_star) FILTER (v IS NOT NULL) > 1
            THEN corr(v, true_star) END AS correlation
FROM (SELECT unnest(${input_names}) AS feature) LEFT JOIN cells USING (feature) GROUP BY feature
