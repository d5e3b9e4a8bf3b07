-- The 19 inputs from user features `u`.
[u.review_count, u.average_stars, u.num_friends, u.num_elite, u.useful_user, u.funny_user,
 u.cool_user, u.fans, u.compliment_hot, u.compliment_more, u.compliment_profile, u.compliment_cute,
 u.compliment_list, u.compliment_note, u.compliment_plain, u.compliment_cool, u.compliment_funny,
 u.compliment_writer, u.compliment_photos]::DOUBLE[]
