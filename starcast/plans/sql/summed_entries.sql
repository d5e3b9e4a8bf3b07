-- Per business and dimension, the weighted sum of its tags' vectors.
SELECT business_id, dim, count(tag) AS tag_count, count(word) AS known_count,
       coalesce(sum(0.001 / (0.001 + word_count / (SELECT count(*) FROM tag_vectors))
                    * vector[dim + 1] ORDER BY tag), 0) AS entry
FROM (${business_ids})
LEFT JOIN (${category_tags}) USING (business_id)
LEFT JOIN tag_vectors ON word = tag, range(50) dims(dim)
GROUP BY business_id, dim
