WITH links (child_table, child_column, parent_table, parent_column) AS (
    VALUES ('raw_order_items', 'order_id', 'raw_orders', 'order_id'),
        ('raw_order_payments', 'order_id', 'raw_orders', 'order_id'),
        ('raw_order_reviews', 'order_id', 'raw_orders', 'order_id'),
        ('raw_orders', 'customer_id', 'raw_customers', 'customer_id'),
        ('raw_order_items', 'product_id', 'raw_products', 'product_id'),
        ('raw_order_items', 'seller_id', 'raw_sellers', 'seller_id'),
        ('raw_customers', 'customer_zip_code_prefix',
            'raw_geolocation', 'geolocation_zip_code_prefix'),
        ('raw_sellers', 'seller_zip_code_prefix', 'raw_geolocation', 'geolocation_zip_code_prefix'),
        ('raw_products', 'product_category_name', 'raw_translation', 'product_category_name')
),
children AS (
    SELECT child_table, parent_table, row_seq, value
    FROM links JOIN source_cells ON table_name = child_table AND column_name = child_column
),
parents AS (
    SELECT DISTINCT child_table, parent_table, value, true AS found
    FROM links JOIN source_cells ON table_name = parent_table AND column_name = parent_column
    WHERE value IS NOT NULL
),
matched AS (SELECT * FROM children FULL JOIN parents USING (child_table, parent_table, value))
SELECT child_table, parent_table, count(row_seq) AS child_rows,
    count(row_seq) FILTER (value IS NULL) AS null_rows,
    count(value) FILTER (found IS NULL) AS orphan_rows,
    count(DISTINCT value) FILTER (found IS NULL) AS orphan_values,
    count(value) FILTER (row_seq IS NULL) AS unused_parents
FROM links LEFT JOIN matched USING (child_table, parent_table) GROUP BY ALL
