SELECT grouping(purchase_month, customer_state, category)::INTEGER AS rollup_level, purchase_month,
    customer_state, category, count(*) AS n_items, count(DISTINCT order_id) AS n_orders,
    coalesce(sum(price), 0)::DECIMAL(28, 2) AS revenue,
    coalesce(sum(freight_value), 0)::DECIMAL(28, 2) AS freight
FROM sold_items GROUP BY CUBE (purchase_month, customer_state, category) HAVING n_items > 0
