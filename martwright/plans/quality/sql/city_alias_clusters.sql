-- DuckDB measures edits in bytes, which equals code points once Latin letters are folded.
WITH RECURSIVE places AS (
    SELECT zip_code_prefix, state, city, count(*) AS n_rows,
        regexp_replace(strip_accents(lower(city)), '[ \t\r\n]', '', 'g') AS letters
    FROM points WHERE zip_code_prefix IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL
    GROUP BY zip_code_prefix, state, city
),
links AS (
    SELECT DISTINCT state, a.city, b.city AS other
    FROM places a JOIN places b USING (state, zip_code_prefix)
    WHERE levenshtein(a.letters, b.letters) <= 1
),
connected AS (
    SELECT * FROM links
    UNION
    SELECT c.state, c.city, l.other FROM connected c
    JOIN links l ON c.state = l.state AND c.other = l.city
),
uses AS (SELECT state, city AS other, sum(n_rows) AS n_rows FROM places GROUP BY ALL)
SELECT state, city, first(other ORDER BY n_rows DESC, other) AS preferred_city,
    count(*) AS cluster_size
FROM connected JOIN uses USING (state, other) GROUP BY ALL
