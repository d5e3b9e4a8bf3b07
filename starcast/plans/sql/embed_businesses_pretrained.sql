WITH entries AS (${summed_entries}),
vectors AS (
    SELECT business_id, list(entry * (1 - loading * loading) ORDER BY dim) AS category_vector
    FROM entries JOIN (${axis_of_entries}) USING (dim) GROUP BY business_id
)
SELECT * EXCLUDE (categories, state, city)
FROM (${build_business_features}) JOIN vectors USING (business_id)
