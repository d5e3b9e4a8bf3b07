SELECT tag, tag_count, word IS NOT NULL AS known,
       coalesce(0.001 / (0.001 + word_count / (SELECT count(*) FROM tag_vectors)), 1) AS weight,
       coalesce(vector, [0::DOUBLE FOR i IN range(50)]) AS vector
FROM (SELECT tag, count(*) AS tag_count FROM (${category_tags}) GROUP BY tag)
LEFT JOIN tag_vectors ON word = tag
