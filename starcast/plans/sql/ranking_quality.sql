WITH gains AS (
    SELECT user_id, business_id, prediction, avg(true_star) AS gain
    FROM (${scored_ratings}) GROUP BY ALL
), ranked AS (
    SELECT user_id, gain,
           row_number() OVER (PARTITION BY user_id ORDER BY round(prediction, 9) DESC, business_id)
               AS predicted,
           row_number() OVER (PARTITION BY user_id ORDER BY gain DESC) AS ideal
    FROM gains
)
SELECT user_id, count(*) AS business_count,
       sum(gain / log2(predicted + 1)) FILTER (predicted <= 10)
       / sum(gain / log2(ideal + 1)) FILTER (ideal <= 10) AS ndcg
FROM ranked GROUP BY user_id HAVING count(*) >= 2
