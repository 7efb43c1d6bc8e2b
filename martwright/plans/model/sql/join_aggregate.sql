SELECT * FROM raw_order_items LEFT JOIN payment_totals USING (order_id)
