SELECT min(least(order_purchase_timestamp, order_delivered_customer_date)) AS min_ts,
    max(greatest(order_purchase_timestamp, order_delivered_customer_date)) AS max_ts
FROM raw_orders
