SELECT business_id, generate_subscripts(tags, 1)::INT AS position, unnest(tags) AS tag
FROM (SELECT business_id, split(replace(categories, ' ', ''), ',') AS tags FROM businesses)
