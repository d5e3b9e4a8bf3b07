WITH tags AS (SELECT *, count(*) OVER (PARTITION BY tag) >= 3 AS kept FROM (${category_tags})),
documents AS (SELECT count(*) FROM (${business_ids}))
SELECT (FROM documents) AS document_count, count(*) AS tag_count,
       count(DISTINCT tag) AS distinct_tags, count(DISTINCT tag) FILTER (kept) AS vocabulary_size,
       count(*) FILTER (kept) AS kept_tag_count,
       (FROM documents) - count(DISTINCT business_id) FILTER (kept) AS uncovered_documents
FROM tags
