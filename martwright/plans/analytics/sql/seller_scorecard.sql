WITH scores AS (
    SELECT seller_id, avg(average_review_score) AS mean_review_score
    FROM (SELECT DISTINCT seller_id, order_id FROM raw_order_items)
    JOIN review_scores USING (order_id) GROUP BY ALL
)
SELECT seller_id, count(*) AS n_items, count(DISTINCT order_id) AS n_orders,
    count(DISTINCT product_id) AS n_products, coalesce(sum(price), 0)::DECIMAL(28, 2) AS revenue,
    avg((order_delivered_carrier_date > shipping_limit_date)::INTEGER) AS late_handover_share,
    mean_review_score
FROM sold_items LEFT JOIN scores USING (seller_id) WHERE seller_id IS NOT NULL GROUP BY ALL
