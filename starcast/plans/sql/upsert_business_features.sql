WITH lines AS (SELECT *, record ->> 'business_id' AS business_id FROM (${accepted_lines})),
latest_checkins AS (
    SELECT business_id, (record -> 'time')::MAP(VARCHAR, BIGINT) AS time
    FROM lines WHERE source = 'checkin' AND is_latest
), new_businesses AS (${current_businesses}),
new_checkins AS (
    FROM checkins ANTI JOIN latest_checkins USING (business_id) UNION ALL FROM latest_checkins
), new_photos AS (
    SELECT business_id, label FROM photos
    UNION ALL SELECT business_id, record ->> 'label' FROM lines WHERE source = 'photo'
), earlier AS (${build_business_features}),
later AS (
    WITH businesses AS (FROM new_businesses), checkins AS (FROM new_checkins),
         photos AS (FROM new_photos)
    FROM (${build_business_features})
)
SELECT later.*,
       CASE WHEN earlier.business_id IS NULL THEN 'inserted'
            WHEN later IS DISTINCT FROM earlier THEN 'updated' ELSE 'unchanged' END AS change
FROM later LEFT JOIN earlier ON earlier.business_id = later.business_id
