-- The newest sound profile of each business in the feed.
SELECT line_id, unnest(json_transform(record, '{
    "business_id": "VARCHAR", "stars": "DOUBLE", "review_count": "BIGINT", "is_open": "INT",
    "categories": "VARCHAR", "state": "VARCHAR", "city": "VARCHAR", "latitude": "DOUBLE",
    "longitude": "DOUBLE"}'))
FROM (${accepted_lines}) WHERE source = 'business' AND is_latest
