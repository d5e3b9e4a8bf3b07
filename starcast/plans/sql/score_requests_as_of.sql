WITH pairs AS (
    SELECT r.*, line_id
    FROM score_requests r
    LEFT JOIN (${user_versions}) v ON v.user_id = r.user_id AND exported_at <= requested_at
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY exported_at DESC, line_id DESC) = 1
)
SELECT request_id, line_id, prediction FROM (${scored_versions})
