WITH pairs AS (FROM score_requests), profiled AS (${pair_profiles}),
masks AS (
    SELECT subset, list((subset >> group_no) & 1 = 1 ORDER BY place) AS shown
    FROM range(64) subsets(subset), (${input_groups}), range(1, 86) places(place)
    WHERE place BETWEEN low AND high GROUP BY subset
), masked AS (
    SELECT request_id, subset, [if(shown[i], v, NULL) FOR v, i IN estimates || profile] AS x
    FROM (${pair_inputs}), masks
), worth AS (
    SELECT request_id, subset, sum(${leaf_value}) AS score
    FROM masked, (${tree_levels}) GROUP BY ALL
), gains AS (
    SELECT a.request_id, feature_group,
           sum((b.score - a.score) * factorial(bit_count(a.subset))
               * factorial(5 - bit_count(a.subset)) / 720) AS effect
    FROM worth a, (${input_groups}), worth b
    WHERE (a.subset >> group_no) & 1 = 0 AND b.request_id = a.request_id
      AND b.subset = a.subset + (1 << group_no)
    GROUP BY ALL
), ends AS (
    SELECT request_id, arg_min(score, subset) AS base_score, arg_max(score, subset) AS raw_score
    FROM worth GROUP BY request_id
)
SELECT request_id, base_score, raw_score,
       sum(effect) FILTER (feature_group = 'interaction') AS interaction_effect,
       sum(effect) FILTER (feature_group = 'business') AS business_effect,
       sum(effect) FILTER (feature_group = 'checkin') AS checkin_effect,
       sum(effect) FILTER (feature_group = 'photo') AS photo_effect,
       sum(effect) FILTER (feature_group = 'category') AS category_effect,
       sum(effect) FILTER (feature_group = 'user') AS user_effect
FROM ends JOIN gains USING (request_id) GROUP BY ALL
