WITH axis AS (${category_principal_axis}), changed AS (${latest_businesses}),
entries AS (WITH businesses AS (FROM changed) ${summed_entries}),
vectors AS (
    SELECT business_id, list(entry * (1 - loading * loading) ORDER BY dim) AS v
    FROM entries JOIN axis USING (dim) GROUP BY business_id
)
SELECT business_id, line_id, business_id NOT IN (SELECT business_id FROM businesses) AS is_new,
       ${category_columns}
FROM changed JOIN vectors USING (business_id)
