WITH id_columns (table_name, width) AS (
    VALUES ('raw_order_items', 4), ('raw_order_payments', 2), ('raw_order_reviews', 2),
        ('raw_customers', 2)
),
candidates AS (
    SELECT table_name, mask, string_agg(column_name, ',' ORDER BY position) AS key_columns,
        list(position) AS positions
    FROM (SELECT table_name, unnest(range(1, 1 << width)) AS mask FROM id_columns)
    JOIN source_columns USING (table_name) WHERE mask & (1 << (position - 1)) > 0 GROUP BY ALL
),
counted AS (
    SELECT table_name, mask, key_columns, count(row_seq) AS n_rows,
        count(DISTINCT list_select(texts, positions)) AS n_distinct, n_distinct = n_rows AS is_key,
        n_distinct >= 0.99 * n_rows AS is_near_key
    FROM candidates LEFT JOIN source_rows USING (table_name) GROUP BY table_name, mask, key_columns
)
SELECT * EXCLUDE (mask), is_near_key AND NOT EXISTS (
    SELECT 1 FROM counted part WHERE part.table_name = whole.table_name AND part.is_near_key
        AND part.mask <> whole.mask AND part.mask & whole.mask = part.mask
) AS is_minimal
FROM counted whole
