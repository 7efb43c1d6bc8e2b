SELECT o.order_id, customer_key, order_status, order_purchase_timestamp,
    count(i.row_seq) AS n_items, count(DISTINCT i.seller_id) AS n_sellers,
    coalesce(sum(price), 0)::DECIMAL(28, 2) AS price_total,
    coalesce(sum(freight_value), 0)::DECIMAL(28, 2) AS freight_total,
    total_payment_value, payment_installments, average_review_score
FROM first_orders o
LEFT JOIN raw_order_items i USING (order_id)
LEFT JOIN payment_totals USING (order_id)
LEFT JOIN review_scores USING (order_id)
LEFT JOIN customer_dimension c ON o.customer_id IS NOT DISTINCT FROM c.customer_id
GROUP BY ALL
