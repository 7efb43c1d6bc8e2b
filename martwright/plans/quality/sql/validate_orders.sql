WITH tested AS (
    SELECT row_seq, order_id,
        order_id IS NULL AS null_id,
        order_id IS NOT NULL AND row_seq > min(row_seq) OVER (PARTITION BY order_id) AS repeated_id,
        is_known IS NULL AS unknown_customer,
        order_purchase_timestamp IS NULL AS no_purchase_time,
        order_approved_at < order_purchase_timestamp
            OR order_delivered_carrier_date < greatest(order_purchase_timestamp, order_approved_at)
            OR order_delivered_customer_date < greatest(order_purchase_timestamp, order_approved_at,
                order_delivered_carrier_date) AS times_out_of_order,
        order_status = 'delivered' AND order_delivered_customer_date IS NULL
            AS delivered_without_time
    FROM raw_orders
    LEFT JOIN (SELECT customer_id, 1 AS is_known FROM first_customers) USING (customer_id)
)
SELECT row_seq, rule, order_id
FROM (UNPIVOT tested ON COLUMNS(* EXCLUDE (row_seq, order_id)) INTO NAME rule VALUE broken)
WHERE broken
