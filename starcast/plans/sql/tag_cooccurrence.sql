WITH kept AS (
    SELECT business_id, tag, row_number() OVER (PARTITION BY business_id ORDER BY position) AS place
    FROM (${category_tags}) WHERE tag IN (SELECT word FROM (${tag_vocabulary}))
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS pair_count,
       count(DISTINCT business_id) AS business_count
FROM kept a JOIN kept b USING (business_id)
WHERE a.tag < b.tag AND abs(a.place - b.place) <= 2
GROUP BY ALL
