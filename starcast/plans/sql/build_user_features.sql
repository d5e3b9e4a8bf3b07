SELECT user_id, ${user_feature_columns} FROM user_profiles
