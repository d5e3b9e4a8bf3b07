-- The 19 features of a user profile, as a select list.
review_count, average_stars,
if(friends = 'None', 0, length(friends)) AS num_friends,
if(elite = 'None', 0, length(elite)) AS num_elite,
useful AS useful_user, funny AS funny_user, cool AS cool_user, fans,
compliment_hot, compliment_more, compliment_profile, compliment_cute, compliment_list,
compliment_note, compliment_plain, compliment_cool, compliment_funny, compliment_writer,
compliment_photos
