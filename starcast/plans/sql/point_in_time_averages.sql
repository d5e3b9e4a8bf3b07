SELECT *, count(*) OVER of_user AS user_count, avg(true_star) OVER of_user AS user_average,
       count(*) OVER of_business AS business_count,
       avg(true_star) OVER of_business AS business_average
FROM (${labelled_ratings})
WINDOW of_user AS (PARTITION BY user_id ORDER BY epoch_us(rated_at)
                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       of_business AS (PARTITION BY business_id ORDER BY epoch_us(rated_at)
                       RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
