SELECT user_id,
       if(friends = 'None', 0, len([e FOR e IN split(replace(friends, ' ', ''), ',') IF e <> '']))
           AS friend_count,
       if(elite = 'None', 0, len([e FOR e IN split(replace(elite, ' ', ''), ',') IF e <> '']))
           AS elite_years
FROM user_profiles
