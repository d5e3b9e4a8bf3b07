-- The rows of `inputs` with their `raw_score` and `prediction`.
WITH sums AS (
    SELECT x, sum(${leaf_value}) AS raw_score
    FROM (SELECT DISTINCT estimates || profile AS x FROM inputs), (${tree_levels}) GROUP BY x
)
SELECT inputs.*, raw_score, least(greatest(raw_score, 1), 5) AS prediction
FROM inputs JOIN sums ON x IS NOT DISTINCT FROM estimates || profile
