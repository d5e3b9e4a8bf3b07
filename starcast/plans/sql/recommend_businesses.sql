WITH homes AS (
    SELECT user_id, state, city
    FROM ratings JOIN businesses USING (business_id)
    WHERE state IS NOT NULL AND city IS NOT NULL
    GROUP BY user_id, state, city
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, state, city) = 1
), pairs AS (
    SELECT user_id, business_id FROM homes JOIN businesses USING (state, city) WHERE is_open = 1
    EXCEPT SELECT user_id, business_id FROM ratings
)
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id
                           ORDER BY round(prediction, 9) DESC, business_id))::INT AS rank,
       business_id, prediction
FROM (${scored_pairs}) QUALIFY rank <= 10
