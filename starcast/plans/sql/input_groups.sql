-- The groups of rating inputs, with the first and last place of each among the 85.
FROM (VALUES (0, 'interaction', 1, 4), (1, 'business', 5, 9), (2, 'checkin', 10, 11),
             (3, 'photo', 12, 16), (4, 'category', 17, 66), (5, 'user', 67, 85))
     input_groups(group_no, feature_group, low, high)
