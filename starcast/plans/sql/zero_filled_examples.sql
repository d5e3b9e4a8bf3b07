-- The interaction training set without its random holdout mark.
WITH pairs AS (${interaction_targets})
SELECT user_id, business_id, useful_review, funny_review, cool_review, likes, ${profile_columns}
FROM (SELECT * REPLACE ([coalesce(p, 0) FOR p IN profile] AS profile) FROM (${pair_profiles}))
