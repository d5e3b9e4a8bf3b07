SELECT bin::INT AS bin, count(miss) AS rating_count, avg(prediction) AS mean_prediction,
       avg(true_star) AS mean_stars, sqrt(avg(miss ^ 2)) AS rmse
FROM range(8) bins(bin)
LEFT JOIN (${scored_ratings})
    ON prediction >= 1 + bin / 2 AND (prediction < 1.5 + bin / 2 OR bin = 7)
GROUP BY bin
