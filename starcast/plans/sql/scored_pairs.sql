-- The rows of `pairs`, scored by the ready-made models.
WITH profiled AS (${pair_profiles}), inputs AS (${pair_inputs})
SELECT * FROM (${pair_scores})
