-- The rows of `pairs` with their 81 profile inputs as `profile`.
SELECT pairs.*,
       [b.stars, b.review_count, b.is_open, b.latitude, b.longitude, b.total_checkin,
        b.avg_checkin, b.food, b.drink, b.outside, b.inside, b.menu]::DOUBLE[]
       || coalesce(b.category_vector, [NULL::DOUBLE FOR i IN range(50)])
       || ${user_input_list} AS profile
FROM pairs
LEFT JOIN (${embed_businesses_pretrained}) b ON b.business_id = pairs.business_id
LEFT JOIN (${build_user_features}) u ON u.user_id = pairs.user_id
