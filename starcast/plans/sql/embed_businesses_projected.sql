WITH entries AS (
    SELECT business_id, dim,
           coalesce(sum(0.001 / (0.001 + word_count / (SELECT sum(word_count) FROM tag_vectors))
                        * vector[dim + 1] ORDER BY tag) / count(tag), 0) AS entry
    FROM (${business_ids})
    LEFT JOIN (${category_tags}) USING (business_id)
    LEFT JOIN tag_vectors ON word = tag, range(50) dims(dim)
    GROUP BY business_id, dim
), projected AS (
    SELECT business_id, dim,
           entry - loading * sum(entry * loading) OVER (PARTITION BY business_id) AS remainder
    FROM entries JOIN (${axis_of_entries}) USING (dim)
)
SELECT business_id, ${category_columns}
FROM (SELECT business_id, list(remainder ORDER BY dim) AS v FROM projected GROUP BY business_id)
