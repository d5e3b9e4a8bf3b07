SELECT user_id, business_id, coalesce(useful, 0) AS useful_review,
       coalesce(funny, 0) AS funny_review, coalesce(cool, 0) AS cool_review,
       coalesce(likes, 0) AS likes
FROM reviews FULL JOIN tips USING (user_id, business_id)
