WITH matched AS (
    SELECT i.row_seq, count(o.row_seq) AS n_orders
    FROM raw_order_items i LEFT JOIN raw_orders o ON i.order_id IS NOT DISTINCT FROM o.order_id
    GROUP BY ALL
)
SELECT (SELECT count(*) FROM raw_order_items) AS item_rows,
    (SELECT count(*) FROM raw_orders) AS order_rows,
    (SELECT count(*) FROM item_fact) AS fact_rows,
    (SELECT count(*) FROM matched WHERE n_orders > 1) AS multiplied_items,
    (SELECT count(*) FROM matched WHERE n_orders = 0) AS items_without_order,
    (SELECT count(*) FROM raw_orders o ANTI JOIN raw_order_items i
        ON i.order_id IS NOT DISTINCT FROM o.order_id) AS orders_without_items,
    (SELECT count(*) FROM item_fact) = (SELECT count(*) FROM raw_order_items) AS grain_kept,
    (SELECT coalesce(sum(payment_value), 0) FROM raw_order_payments)::DECIMAL(28, 2)
        AS source_payment_total,
    (SELECT coalesce(sum(payment_value), 0) FROM raw_order_payments
        SEMI JOIN raw_order_items USING (order_id))::DECIMAL(28, 2) AS covered_payment_total,
    (SELECT coalesce(sum(total_payment_value), 0) FROM item_fact)::DECIMAL(28, 2)
        AS naive_payment_total
