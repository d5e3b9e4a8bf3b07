WITH mentions(table_name, column_name, id) AS (
    SELECT 'checkins', 'business_id', business_id FROM checkins
    UNION ALL SELECT 'photos', 'business_id', business_id FROM photos
    UNION ALL SELECT 'reviews', 'business_id', business_id FROM reviews
    UNION ALL SELECT 'tips', 'business_id', business_id FROM tips
    UNION ALL SELECT 'ratings', 'business_id', business_id FROM ratings
    UNION ALL SELECT 'score_requests', 'business_id', business_id FROM score_requests
    UNION ALL SELECT 'reviews', 'user_id', user_id FROM reviews
    UNION ALL SELECT 'tips', 'user_id', user_id FROM tips
    UNION ALL SELECT 'ratings', 'user_id', user_id FROM ratings
    UNION ALL SELECT 'score_requests', 'user_id', user_id FROM score_requests
), counts AS (
    SELECT table_name, column_name, id, count(*) AS n,
           id IS NOT NULL
           AND if(column_name = 'user_id', id NOT IN (SELECT user_id FROM user_profiles),
                  id NOT IN (SELECT business_id FROM businesses)) AS orphan
    FROM mentions GROUP BY table_name, column_name, id
), audited(table_name, column_name) AS (
    SELECT unnest(['checkins', 'photos', 'reviews', 'tips', 'ratings', 'score_requests']),
           'business_id'
    UNION ALL SELECT unnest(['reviews', 'tips', 'ratings', 'score_requests']), 'user_id'
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (id IS NULL), 0)::BIGINT AS null_rows, count(id) AS distinct_ids,
       count(*) FILTER (orphan) AS orphan_ids,
       coalesce(sum(n) FILTER (orphan), 0)::BIGINT AS orphan_rows,
       coalesce(max(n) FILTER (id IS NOT NULL), 0) AS max_rows_per_id
FROM audited LEFT JOIN counts USING (table_name, column_name) GROUP BY ALL
