-- The names of the 85 rating inputs, in order.
(['useful_review', 'funny_review', 'cool_review', 'likes', 'stars', 'business_review_count',
  'is_open', 'latitude', 'longitude', 'total_checkin', 'avg_checkin', 'food', 'drink', 'outside',
  'inside', 'menu']
 || ['category_' || i FOR i IN range(50)]
 || ['user_review_count', 'average_stars', 'num_friends', 'num_elite', 'useful_user', 'funny_user',
     'cool_user', 'fans', 'compliment_hot', 'compliment_more', 'compliment_profile',
     'compliment_cute', 'compliment_list', 'compliment_note', 'compliment_plain',
     'compliment_cool', 'compliment_funny', 'compliment_writer', 'compliment_photos'])
