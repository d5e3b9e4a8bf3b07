SELECT count(*) AS rating_count,
       (SELECT count(*) FROM ratings WHERE stars IS NULL) AS unlabelled_count,
       sqrt(avg(miss ^ 2)) AS rmse, sqrt(avg((raw_score - true_star) ^ 2)) AS raw_rmse,
       count(*) FILTER (raw_score < 1) AS clamped_low,
       count(*) FILTER (raw_score > 5) AS clamped_high
FROM (${scored_ratings})
