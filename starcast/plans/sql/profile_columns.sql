-- The 81 inputs in `profile`, as a select list.
profile[1] AS stars, profile[2] AS business_review_count, profile[3] AS is_open,
profile[4] AS latitude, profile[5] AS longitude, profile[6] AS total_checkin,
profile[7] AS avg_checkin, profile[8] AS food, profile[9] AS drink, profile[10] AS outside,
profile[11] AS inside, profile[12] AS menu,
CASE WHEN profile[13] IS NOT NULL THEN profile[13:62] END AS category_vector,
profile[63] AS user_review_count, profile[64] AS average_stars, profile[65] AS num_friends,
profile[66] AS num_elite, profile[67] AS useful_user, profile[68] AS funny_user,
profile[69] AS cool_user, profile[70] AS fans, profile[71] AS compliment_hot,
profile[72] AS compliment_more, profile[73] AS compliment_profile, profile[74] AS compliment_cute,
profile[75] AS compliment_list, profile[76] AS compliment_note, profile[77] AS compliment_plain,
profile[78] AS compliment_cool, profile[79] AS compliment_funny, profile[80] AS compliment_writer,
profile[81] AS compliment_photos
