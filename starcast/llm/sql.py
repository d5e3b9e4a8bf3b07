"""DuckDB SQL reference implementations of the corpus queries, used to verify results in tests."""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

DOCUMENTS_WITHOUT_BOILERPLATE = r"""
WITH parts AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents
), lines AS (
    SELECT *, regexp_replace(line, '^[ \t\r\f\v]+|[ \t\r\f\v]+$', '', 'g') AS trimmed
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, unnest(range(len(parts))) AS place FROM parts
    )
), widespread AS (
    SELECT trimmed, true AS removed FROM lines
    WHERE trimmed <> '' GROUP BY trimmed HAVING count(DISTINCT source) >= 10
)
SELECT
    doc_id,
    count(line) AS n_lines,
    count(removed) AS n_removed,
    CASE WHEN count(line) > 0 THEN
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (removed IS NULL), '')
    END AS text
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN widespread USING (trimmed)
GROUP BY doc_id
"""

BENCHMARK_OVERLAP = f"""
WITH docs AS (
    SELECT doc_id, {_WORDS} AS words FROM documents
), items AS (
    SELECT row_number() OVER () AS item, item_id, words, least(len(words), 10) AS width
    FROM (SELECT item_id, {_WORDS} AS words FROM benchmark) WHERE len(words) > 0
), item_windows AS (
    SELECT item, item_id, width, origin, words[origin + 1:origin + width] AS passage
    FROM (SELECT *, unnest(range(len(words) - width + 1)) AS origin FROM items)
), doc_windows AS (
    SELECT
        doc_id,
        unnest(range(len(words) - width + 1)) AS place,
        unnest([words[i + 1:i + width] FOR i IN range(len(words) - width + 1)]) AS passage
    FROM docs, (SELECT DISTINCT width FROM items)
), hits AS (
    SELECT
        doc_id, item, item_id, width, place,
        place - origin AS shift,
        place - row_number() OVER (PARTITION BY doc_id, item, place - origin ORDER BY place) AS run
    FROM doc_windows JOIN item_windows USING (passage)
), covered AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit
    FROM (SELECT doc_id, unnest(range(place, place + width)) AS word FROM hits) GROUP BY doc_id
), quoted AS (
    SELECT doc_id, count(id) AS n_items, string_agg(id, ',' ORDER BY id) AS ids
    FROM (SELECT DISTINCT doc_id, item_id::VARCHAR AS id FROM hits) GROUP BY doc_id
), longest AS (
    SELECT doc_id, max(size) AS longest_match
    FROM (
        SELECT doc_id, count(*) + width - 1 AS size
        FROM hits GROUP BY doc_id, item, width, shift, run
    )
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items,
    sha256(coalesce(ids, '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated,
    coalesce(longest_match, 0) AS longest_match
FROM docs
LEFT JOIN covered USING (doc_id) LEFT JOIN quoted USING (doc_id) LEFT JOIN longest USING (doc_id)
"""

# Covers only the `license_labels` columns that don't depend on license notices or word frequencies.
LICENSE_NAME_PLACES = f"""
WITH docs AS (
    SELECT doc_id, {_WORDS} AS words FROM documents
), phrases (phrase, label) AS (
    VALUES
        (['mit', 'license'], 'mit'),
        (['apache', 'license'], 'apache'),
        (['general', 'public', 'license'], 'gpl')
), places AS (
    SELECT
        doc_id,
        label,
        unnest([i FOR i IN range(len(words)) IF words[i + 1:i + len(phrase)] = phrase]) AS place
    FROM docs, phrases
)
SELECT
    doc_id,
    any_value(len(words)) AS n_words,
    count(place) AS n_base,
    min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN places USING (doc_id)
GROUP BY doc_id
"""
