WITH latest AS (SELECT * EXCLUDE (exported_at, is_latest) FROM (${user_versions}) WHERE is_latest)
SELECT * FROM latest
UNION ALL SELECT *, NULL FROM (${build_user_features}) ANTI JOIN latest USING (user_id)
