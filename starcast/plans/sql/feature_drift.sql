WITH pairs AS (
    SELECT user_id, business_id, true AS training FROM ratings WHERE stars IS NOT NULL
    UNION ALL SELECT user_id, business_id, false FROM score_requests
), cells AS (
    SELECT training, unnest(${input_names}[5:]) AS feature, unnest(profile) AS v
    FROM (${pair_profiles})
), steps AS (
    SELECT *,
           count(v) FILTER (training) OVER up_to / nullif(count(v) FILTER (training) OVER whole, 0)
           - count(v) FILTER (NOT training) OVER up_to
             / nullif(count(v) FILTER (NOT training) OVER whole, 0) AS gap
    FROM cells
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY v)
)
SELECT feature, avg((v IS NULL)::INT) FILTER (training) AS train_null_share,
       avg((v IS NULL)::INT) FILTER (NOT training) AS score_null_share,
       max(abs(gap)) AS ks_distance
FROM (SELECT unnest(${input_names}[5:]) AS feature) LEFT JOIN steps USING (feature)
WHERE NOT starts_with(feature, 'category_') GROUP BY feature
