WITH counts AS (SELECT tag, count(*) AS tag_count FROM (${category_tags}) GROUP BY tag),
totals AS (SELECT count(*) AS words, sum(tag_count) AS tokens FROM counts WHERE tag_count >= 3)
SELECT tag, tag_count, tag_count >= 3 AS in_vocabulary,
       if(in_vocabulary, 0.001 / (0.001 + tag_count / words), 1) AS weight,
       if(in_vocabulary, 0.001 / (0.001 + tag_count / tokens), 1) AS token_weight
FROM counts, totals
