SELECT 'order_purchase_timestamp' AS column_name, min(order_purchase_timestamp) AS min_value,
    max(order_purchase_timestamp) AS max_value
FROM raw_orders
