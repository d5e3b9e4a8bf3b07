SELECT user_id, business_id, rated_at, stars AS true_star FROM ratings WHERE stars IS NOT NULL
