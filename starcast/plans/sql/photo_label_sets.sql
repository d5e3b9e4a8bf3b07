SELECT business_id, list_sort(list_distinct(list(label))) AS labels,
       count(DISTINCT photo_id) AS photo_count,
       count(DISTINCT photo_id) FILTER (
           label IS NULL OR label NOT IN ('food', 'drink', 'outside', 'inside', 'menu')
       ) AS unflagged_count
FROM photos GROUP BY business_id
