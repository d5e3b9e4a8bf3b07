-- The business profiles after all sound lines of the feed.
WITH latest AS (SELECT * EXCLUDE (line_id) FROM (${latest_businesses}))
SELECT * FROM businesses ANTI JOIN latest USING (business_id)
UNION ALL BY NAME SELECT * FROM latest
