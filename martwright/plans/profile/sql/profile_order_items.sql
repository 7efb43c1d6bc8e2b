SELECT * EXCLUDE (table_name) FROM report_rows
WHERE table_name = 'raw_order_items'
    AND (section <> 'unique'
        OR column_name IN ('order_id', 'order_item_id', 'product_id', 'seller_id'))
    AND section <> 'counts'
UNION ALL
SELECT 'duplicates', 'order_id,order_item_id,product_id,seller_id', 'extra_rows',
    count(*) - count(DISTINCT (order_id, order_item_id, product_id, seller_id)), NULL
FROM raw_order_items
