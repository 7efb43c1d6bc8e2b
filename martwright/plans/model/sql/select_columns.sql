SELECT row_seq, order_id, order_purchase_timestamp, order_delivered_customer_date FROM raw_orders
