SELECT line_id, source, verdict,
       CASE WHEN verdict = 'accepted' AND source IN ('user', 'review', 'tip')
            THEN record ->> 'user_id' END AS user_id,
       CASE WHEN verdict = 'accepted' AND source <> 'user'
            THEN record ->> 'business_id' END AS business_id
FROM (${checked_json_lines})
