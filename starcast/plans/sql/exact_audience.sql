-- The exact figures that the audience report estimates.
SELECT tag, count(*) AS contact_count, count(DISTINCT user_id) AS user_count
FROM (SELECT user_id, business_id FROM reviews UNION ALL SELECT user_id, business_id FROM tips)
JOIN (SELECT DISTINCT business_id, tag FROM (${category_tags})) USING (business_id)
GROUP BY tag
