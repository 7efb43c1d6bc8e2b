SELECT date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month, payment_type,
    count(*) AS n_payments, count(DISTINCT order_id) AS n_orders,
    coalesce(sum(payment_value), 0)::DECIMAL(28, 2) AS paid_total,
    avg(payment_installments) AS mean_installments,
    paid_total::DOUBLE / nullif(sum(paid_total) OVER (PARTITION BY purchase_month), 0) AS paid_share
FROM raw_order_payments LEFT JOIN first_orders USING (order_id)
GROUP BY purchase_month, payment_type
