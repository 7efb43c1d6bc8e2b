SELECT item_row_seq, order_row_seq, order_id, order_status, price, customer_key, seller_key,
    product_key, total_payment_value, payment_installments, average_review_score,
    product_category_name, c.lat AS customer_lat, c.lng AS customer_lng, s.lat AS seller_lat,
    s.lng AS seller_lng
FROM traced_item_fact
LEFT JOIN customer_dimension c USING (customer_key)
LEFT JOIN seller_dimension s USING (seller_key)
LEFT JOIN product_dimension USING (product_key)
