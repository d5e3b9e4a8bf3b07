WITH lines AS (
    SELECT line_id, file_name, if(suffix(line, chr(13)), line[:-2], line) AS body
    FROM feed_lines WHERE source = 'pairs' AND body <> ''
), split AS (
    SELECT line_id, file_name,
           CASE WHEN regexp_full_match(body || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
               nullif(if(prefix(field, '"'), replace(field[2:-2], '""', '"'), field), '')
               FOR field IN regexp_extract_all(body || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ] END AS fields
    FROM lines
), judged AS (
    SELECT *, first_value(fields) OVER in_file AS header,
           CASE WHEN (len(header) = 3 OR list_sort(header) = ['business_id', 'user_id'])
                     IS NOT TRUE THEN 'bad_header'
                WHEN len(fields) IS DISTINCT FROM len(header) THEN 'bad_row'
                WHEN NOT regexp_full_match(fields[3], '-?[0-9]+([.][0-9]+)?') THEN 'bad_label'
                ELSE 'accepted' END AS verdict,
           len(header) = 2 AND header[1] = 'business_id' AS swapped
    FROM split
    WINDOW in_file AS (PARTITION BY file_name ORDER BY line_id)
    QUALIFY row_number() OVER in_file > 1
)
SELECT line_id, file_name, verdict,
       CASE WHEN verdict = 'accepted' THEN fields[if(swapped, 2, 1)] END AS user_id,
       CASE WHEN verdict = 'accepted' THEN fields[if(swapped, 1, 2)] END AS business_id,
       CASE WHEN verdict = 'accepted' THEN fields[3]::DOUBLE END AS true_star
FROM judged
