-- The rows of `pairs`, scored with the user profile of their `line_id` where they have one.
WITH profiled AS (
    SELECT p.* REPLACE (
        if(p.line_id IS NULL, profile, profile[:62] || ${user_input_list}) AS profile)
    FROM (${pair_profiles}) p LEFT JOIN (${user_versions}) u ON u.line_id = p.line_id
), inputs AS (${pair_inputs})
SELECT * FROM (${pair_scores})
