SELECT i.*, seller_key
FROM raw_order_items i LEFT JOIN seller_dimension s ON i.seller_id IS NOT DISTINCT FROM s.seller_id
