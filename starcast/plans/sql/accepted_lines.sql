-- The sound JSON lines; `is_latest` marks the newest version of a profile or check-in record.
SELECT *, row_number() OVER (
           PARTITION BY source, record ->> if(source = 'user', 'user_id', 'business_id')
           ORDER BY exported_at DESC, line_id DESC) = 1 AS is_latest
FROM (${checked_json_lines}) WHERE verdict = 'accepted'
