WITH cells AS (
    SELECT update_seq, order_id, updated_at,
        unnest(['customer_id', 'order_status', 'order_purchase_timestamp', 'order_approved_at',
            'order_delivered_carrier_date', 'order_delivered_customer_date',
            'order_estimated_delivery_date']) AS column_name,
        unnest([customer_id, order_status]) AS new_text,
        unnest([NULL, NULL, order_purchase_timestamp, order_approved_at,
            order_delivered_carrier_date, order_delivered_customer_date,
            order_estimated_delivery_date]) AS new_ts
    FROM (SELECT DISTINCT * FROM order_updates UNION ALL BY NAME FROM first_orders)
    WHERE order_id IS NOT NULL
)
SELECT update_seq, column_name, order_id, updated_at, lag(new_text) OVER versions AS old_text,
    new_text, lag(new_ts) OVER versions AS old_ts, new_ts
FROM cells
WINDOW versions AS (PARTITION BY order_id, column_name ORDER BY updated_at NULLS FIRST, update_seq)
QUALIFY update_seq IS NOT NULL
    AND (old_text IS DISTINCT FROM new_text OR old_ts IS DISTINCT FROM new_ts)
