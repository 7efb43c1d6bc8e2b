WITH keys (table_name, key_width) AS (
    VALUES ('raw_orders', 1), ('raw_order_items', 4), ('raw_order_payments', 2),
        ('raw_order_reviews', 2), ('raw_products', 1), ('raw_sellers', 1), ('raw_customers', 1)
),
later_rows AS (
    SELECT table_name, row_seq, texts, first(row_seq) OVER same_key AS first_row_seq,
        first(texts) OVER same_key AS first_texts
    FROM source_rows JOIN keys USING (table_name)
    WINDOW same_key AS (PARTITION BY table_name, texts[:key_width] ORDER BY row_seq)
    QUALIFY row_seq <> first_row_seq
)
SELECT table_name, row_seq, first_row_seq,
    coalesce(string_agg(column_name, ',' ORDER BY position)
        FILTER (texts[position] IS DISTINCT FROM first_texts[position]), '') AS differing_columns
FROM later_rows JOIN source_columns USING (table_name) GROUP BY ALL
