SELECT tag AS word, count(*) AS word_count, count(DISTINCT business_id) AS business_count
FROM (${category_tags}) GROUP BY tag HAVING count(*) >= 3
