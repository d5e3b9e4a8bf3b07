WITH pairs AS (${interaction_targets}), profiled AS (${pair_profiles}),
compared AS (
    SELECT [useful_review, funny_review, cool_review, likes] AS seen, estimates
    FROM (${pair_inputs})
), per_target AS (
    SELECT ['useful_review', 'funny_review', 'cool_review', 'likes'][i] AS target,
           count(seen) AS row_count, avg((estimates[i] - seen[i]) ^ 2) AS mse,
           var_pop(seen[i]) AS baseline_mse
    FROM range(1, 5) places(i) LEFT JOIN compared ON true GROUP BY i
)
SELECT * FROM per_target
UNION ALL SELECT 'all', max(row_count), avg(mse), avg(baseline_mse) FROM per_target
