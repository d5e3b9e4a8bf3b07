SELECT user_id, business_id, useful AS useful_review, funny AS funny_review, cool AS cool_review,
       reviews.text AS review, tips.text AS tip, likes
FROM reviews FULL JOIN tips USING (user_id, business_id)
