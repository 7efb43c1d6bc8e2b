WITH worded AS (
    SELECT doc_id, item_id,
        regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME FROM benchmark)
),
places AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id, item_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (SELECT doc_id, item_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM worded)
),
hits AS (
    SELECT d.doc_id, i.item_id::VARCHAR AS item, unnest(range(d.place, d.place + len(i.run))) AS hit
    FROM places d JOIN places i ON d.word = i.word AND d.run[:len(i.run)] = i.run
    WHERE d.doc_id IS NOT NULL AND i.item_id IS NOT NULL AND (len(i.run) = 10 OR i.place = 1)
)
SELECT doc_id, max(len(words)) AS n_words, count(DISTINCT hit) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM worded LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL GROUP BY doc_id
