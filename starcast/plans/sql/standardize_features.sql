WITH training AS (WITH pairs AS (${interaction_targets}) ${pair_profiles}),
requests AS (WITH pairs AS (FROM score_requests) ${pair_profiles}),
per_input AS (
    SELECT i, avg(coalesce(profile[i], 0)) AS mean, var_pop(coalesce(profile[i], 0)) AS variance
    FROM training, range(1, 82) places(i) GROUP BY i
), scaled AS (
    SELECT request_id,
           list((coalesce(profile[i], 0) - coalesce(mean, 0)) / sqrt(coalesce(variance, 0) + 0.001)
                ORDER BY i) AS profile
    FROM requests, (FROM range(1, 82) places(i) LEFT JOIN per_input USING (i)) GROUP BY request_id
)
SELECT request_id, ${profile_columns} FROM scaled
