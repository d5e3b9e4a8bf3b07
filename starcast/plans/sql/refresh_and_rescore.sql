WITH axis AS (${category_principal_axis}), refreshed AS (${upsert_business_features}),
entries AS (WITH businesses AS (FROM refreshed) ${summed_entries}),
embedded AS (
    SELECT business_id, list(entry * (1 - loading * loading) ORDER BY dim) AS category_vector
    FROM entries JOIN axis USING (dim) GROUP BY business_id
), named AS (
    SELECT DISTINCT source = 'user' AS is_user,
           record ->> if(source = 'user', 'user_id', 'business_id') AS id
    FROM (${accepted_lines}) WHERE source IN ('business', 'checkin', 'photo', 'user')
), earlier AS (${score_pairs_frozen}),
profiled AS (
    SELECT p.request_id, p.user_id, p.business_id, p.prediction AS old_prediction,
           [b.stars, b.review_count, b.is_open, b.latitude, b.longitude, b.total_checkin,
            b.avg_checkin, b.food, b.drink, b.outside, b.inside, b.menu]::DOUBLE[]
           || coalesce(e.category_vector, [NULL::DOUBLE FOR i IN range(50)])
           || ${user_input_list} AS profile
    FROM earlier p
    LEFT JOIN refreshed b ON b.business_id = p.business_id
    LEFT JOIN embedded e ON e.business_id = p.business_id
    LEFT JOIN (${upsert_user_features}) u ON u.user_id = p.user_id
), inputs AS (${pair_inputs})
SELECT request_id, user_id, business_id, old_prediction, prediction,
       EXISTS (FROM named WHERE NOT is_user AND id = business_id) AS business_touched,
       EXISTS (FROM named WHERE is_user AND id = user_id) AS user_touched
FROM (${pair_scores})
