WITH facts AS (
    SELECT f.*, (customer_zip_code_prefix, customer_city, customer_state) AS customer_place,
        (seller_zip_code_prefix, seller_city, seller_state) AS seller_place, product_category_name
    FROM traced_item_fact f
    LEFT JOIN customer_dimension USING (customer_key)
    LEFT JOIN seller_dimension USING (seller_key)
    LEFT JOIN (SELECT row_number() OVER (ORDER BY row_seq) AS product_key, * FROM raw_products)
        USING (product_key)
),
traced (table_name, row_seq, fate, n) AS (
    SELECT 'raw_orders', row_seq, 'kept', (SELECT count(*) FROM facts WHERE order_row_seq = row_seq)
    FROM raw_orders
    UNION ALL
    SELECT 'raw_order_items', row_seq, 'kept',
        (SELECT count(*) FROM facts WHERE item_row_seq = row_seq)
    FROM raw_order_items
    UNION ALL
    SELECT 'raw_order_payments', row_seq, if(order_id IS NULL, 'incomplete', 'kept'),
        (SELECT count(*) FROM facts WHERE order_id = r.order_id)
    FROM raw_order_payments r
    UNION ALL
    SELECT 'raw_order_reviews', row_seq,
        CASE WHEN order_id IS NULL OR review_answer_timestamp IS NULL THEN 'incomplete'
            WHEN row_seq IN (SELECT row_seq FROM latest_reviews) THEN 'kept' ELSE 'superseded' END,
        (SELECT count(*) FROM facts WHERE order_id = r.order_id)
    FROM raw_order_reviews r
    UNION ALL
    SELECT 'raw_customers', row_seq,
        if(row_seq = min(row_seq) OVER (PARTITION BY customer_id), 'kept', 'repeat'),
        (SELECT count(*) FROM facts WHERE customer_id IS NOT DISTINCT FROM r.customer_id)
    FROM raw_customers r
    UNION ALL
    SELECT 'raw_sellers', row_seq,
        if(row_seq = min(row_seq) OVER (PARTITION BY seller_id), 'kept', 'repeat'),
        (SELECT count(*) FROM facts WHERE seller_id IS NOT DISTINCT FROM r.seller_id)
    FROM raw_sellers r
    UNION ALL
    SELECT 'raw_products', row_seq,
        if(row_seq = min(row_seq) OVER (PARTITION BY product_id), 'kept', 'repeat'),
        (SELECT count(*) FROM facts WHERE product_id IS NOT DISTINCT FROM r.product_id)
    FROM raw_products r
    UNION ALL
    SELECT 'raw_geolocation', row_seq,
        CASE WHEN zip_code_prefix IS NULL OR city IS NULL OR state IS NULL THEN 'incomplete'
            WHEN row_seq = min(row_seq) OVER (PARTITION BY zip_code_prefix, city, state, lat, lng)
            THEN 'kept' ELSE 'repeat' END,
        (SELECT count(*) FROM facts
         WHERE customer_place = (zip_code_prefix, city, state)
            OR seller_place = (zip_code_prefix, city, state))
    FROM points
    UNION ALL
    SELECT 'raw_translation', row_seq,
        CASE WHEN product_category_name IS NULL THEN 'incomplete'
            WHEN row_seq = max(row_seq) OVER (PARTITION BY product_category_name)
            THEN 'kept' ELSE 'superseded' END,
        (SELECT count(*) FROM facts WHERE product_category_name = r.product_category_name)
    FROM raw_translation r
)
SELECT table_name, row_seq, fate, if(fate = 'kept', n, 0) AS n_fact_rows FROM traced
