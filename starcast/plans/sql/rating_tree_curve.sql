WITH pairs AS (SELECT *, row_number() OVER () AS row_no FROM (${labelled_ratings})),
profiled AS (${pair_profiles}),
staged AS (
    SELECT true_star, row_number() OVER so_far AS tree_count,
           sum(${leaf_value}) OVER so_far AS score
    FROM (SELECT *, estimates || profile AS x FROM (${pair_inputs})), (${tree_levels})
    WINDOW so_far AS (PARTITION BY row_no ORDER BY tree_no)
), curve AS (
    SELECT tree_count::INT AS tree_count,
           sqrt(avg((least(greatest(score, 1), 5) - true_star) ^ 2)) AS rmse
    FROM staged GROUP BY ALL
)
SELECT tree_count, rmse,
       (min({'error': round(rmse, 9), 'size': tree_count}) OVER (ORDER BY tree_count)).size
           AS best_count,
       tree_count - best_count >= 5 AS stalled
FROM curve
