WITH shipments AS (
    SELECT DISTINCT order_id, seller_id, seller_state, customer_state,
        (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400e6
            AS taken,
        order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS is_late
    FROM sold_items LEFT JOIN first_sellers USING (seller_id)
    WHERE seller_id IS NOT NULL AND order_delivered_customer_date >= order_purchase_timestamp
)
SELECT seller_state, customer_state, count(*) AS n_shipments, avg(taken) AS mean_days,
    median(taken) AS median_days, quantile_cont(taken, 0.9) AS p90_days,
    avg(is_late::INTEGER) AS late_share
FROM shipments GROUP BY ALL
