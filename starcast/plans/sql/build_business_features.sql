WITH slots AS (
    SELECT business_id, coalesce(list_sum(map_values(time)), 0)::BIGINT AS total_checkin,
           total_checkin / nullif(cardinality(time), 0) AS avg_checkin
    FROM checkins WHERE time IS NOT NULL
), flags AS (
    SELECT business_id,
           (count(*) FILTER (label = 'food') > 0)::INT AS food,
           (count(*) FILTER (label = 'drink') > 0)::INT AS drink,
           (count(*) FILTER (label = 'outside') > 0)::INT AS outside,
           (count(*) FILTER (label = 'inside') > 0)::INT AS inside,
           (count(*) FILTER (label = 'menu') > 0)::INT AS menu
    FROM photos GROUP BY business_id
)
SELECT * EXCLUDE (attributes)
FROM (${business_ids})
LEFT JOIN businesses USING (business_id)
LEFT JOIN slots USING (business_id)
LEFT JOIN flags USING (business_id)
