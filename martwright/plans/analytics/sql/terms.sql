-- The terms that the statements of the business reports share.
WITH
english_categories AS (
    SELECT product_id, product_category_name AS category FROM translated_products
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_seq) = 1
),
sold_items AS (
    SELECT *, order_purchase_timestamp::DATE AS purchase_date,
        date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month
    FROM raw_order_items
    LEFT JOIN first_orders USING (order_id)
    LEFT JOIN first_customers USING (customer_id)
    LEFT JOIN english_categories USING (product_id)
),
located_customers AS (
    SELECT customer_id, lat, lng FROM customer_dimension
    WHERE customer_id IS NOT NULL AND isfinite(lat) AND isfinite(lng)
),
located_sellers AS (
    SELECT seller_id, lat, lng FROM seller_dimension
    WHERE seller_id IS NOT NULL AND isfinite(lat) AND isfinite(lng)
),
baskets AS (
    SELECT DISTINCT order_id, product_id FROM raw_order_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
product_pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_both
    FROM baskets a JOIN baskets b USING (order_id) WHERE a.product_id < b.product_id
    GROUP BY ALL HAVING n_both >= 2
)
