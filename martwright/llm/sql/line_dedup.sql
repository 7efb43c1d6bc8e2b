WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
),
line_windows AS (
    SELECT doc_id, number AS first_line, max(number) OVER ahead AS last_line,
        list(line) OVER ahead AS content
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(first_line, last_line + 1)) AS number, true AS goes
    FROM (
        FROM line_windows WHERE len(content) = 3
        QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first_line) > 1
    )
)
SELECT doc_id, count(line) AS n_lines, count(goes) AS n_removed,
    coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (goes IS NULL), min(text[:0])) AS text
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, number)
GROUP BY doc_id
