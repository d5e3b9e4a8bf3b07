SELECT tag, count(DISTINCT business_id) AS business_count, count(*) AS rating_count,
       sqrt(avg(miss ^ 2)) AS rmse, avg(miss) AS mean_error
FROM (${scored_ratings})
JOIN (SELECT DISTINCT business_id, tag FROM (${category_tags})) USING (business_id)
GROUP BY tag
