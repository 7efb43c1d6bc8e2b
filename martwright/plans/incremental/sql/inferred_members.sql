WITH uses (dimension, natural_id, row_seq) AS (
    SELECT 'customer', customer_id, row_seq FROM raw_orders
    UNION ALL SELECT 'seller', seller_id, row_seq FROM raw_order_items
    UNION ALL SELECT 'product', product_id, row_seq FROM raw_order_items
),
members (dimension, natural_id, key) AS (
    SELECT 'customer', customer_id, customer_key FROM customer_dimension
    UNION ALL SELECT 'seller', seller_id, seller_key FROM seller_dimension
    UNION ALL SELECT 'product', product_id, product_key FROM product_dimension
),
last_keys AS (SELECT dimension, max(key) AS last_key FROM members GROUP BY ALL)
SELECT dimension, natural_id,
    coalesce(last_key, 0) + row_number() OVER (PARTITION BY dimension ORDER BY min(row_seq))
        AS surrogate_key,
    count(*) AS n_references
FROM uses ANTI JOIN members USING (dimension, natural_id) LEFT JOIN last_keys USING (dimension)
WHERE natural_id IS NOT NULL GROUP BY dimension, natural_id, last_key
