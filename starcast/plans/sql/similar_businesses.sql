WITH members AS (
    SELECT business_id, state, city, category_vector AS v
    FROM (${embed_businesses_pretrained}) JOIN businesses USING (business_id)
    WHERE list_dot_product(category_vector, category_vector) > 0
), compared AS (
    SELECT a.business_id, b.business_id AS neighbour_id,
           list_cosine_similarity(a.v, b.v) AS similarity
    FROM members a JOIN members b USING (state, city) WHERE a.business_id <> b.business_id
)
SELECT business_id,
       (row_number() OVER (PARTITION BY business_id
                           ORDER BY round(similarity, 6) DESC, neighbour_id))::INT AS rank,
       neighbour_id, similarity
FROM compared QUALIFY rank <= 5
