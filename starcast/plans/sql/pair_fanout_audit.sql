SELECT coalesce(m, 0) AS review_rows, coalesce(n, 0) AS tip_rows, count(*) AS pair_count,
       count(*) * coalesce(m, 1) * coalesce(n, 1) AS interaction_rows,
       interaction_rows / sum(interaction_rows) OVER () AS share
FROM (SELECT user_id, business_id, count(*) AS m FROM reviews GROUP BY ALL)
FULL JOIN (SELECT user_id, business_id, count(*) AS n FROM tips GROUP BY ALL)
USING (user_id, business_id)
GROUP BY m, n
