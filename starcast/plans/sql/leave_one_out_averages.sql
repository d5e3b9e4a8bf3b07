WITH rated AS (${labelled_ratings})
SELECT *
FROM (SELECT DISTINCT user_id, business_id FROM rated) p,
LATERAL (
    SELECT count(*) AS user_count, avg(true_star) AS user_average
    FROM rated r WHERE r.user_id = p.user_id AND r.business_id <> p.business_id
),
LATERAL (
    SELECT count(*) AS business_count, avg(true_star) AS business_average
    FROM rated r WHERE r.business_id = p.business_id AND r.user_id <> p.user_id
)
