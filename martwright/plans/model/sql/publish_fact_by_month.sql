SELECT date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month, count(*) AS n_rows,
    count(DISTINCT order_id) AS n_orders,
    count(*) - count(customer_key + seller_key + product_key) AS unresolved_rows,
    coalesce(sum(price), 0)::DECIMAL(28, 2) AS price_total,
    coalesce(sum(freight_value), 0)::DECIMAL(28, 2) AS freight_total
FROM item_fact GROUP BY ALL
