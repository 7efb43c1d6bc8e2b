SELECT i.*, o.* EXCLUDE (row_seq, order_id)
FROM raw_order_items i LEFT JOIN raw_orders o ON i.order_id IS NOT DISTINCT FROM o.order_id
