SELECT bucket::INT AS bucket,
       if(bucket = 4, '>=4', '>=' || bucket || ' and <' || (bucket + 1)) AS label,
       count(miss) AS rating_count, count(miss) / nullif(sum(count(miss)) OVER (), 0) AS share
FROM range(5) buckets(bucket) LEFT JOIN (${scored_ratings}) ON least(floor(abs(miss)), 4) = bucket
GROUP BY bucket
