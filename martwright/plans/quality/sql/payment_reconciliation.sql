WITH costs AS (
    SELECT order_id, (coalesce(sum(price), 0) + coalesce(sum(freight_value), 0))::DECIMAL(28, 2)
        AS items_total
    FROM raw_order_items GROUP BY ALL
),
payments AS (
    SELECT order_id, coalesce(sum(payment_value), 0)::DECIMAL(28, 2) AS paid_total,
        list_sort(list(payment_sequential)) IS NOT DISTINCT FROM range(1, count(*) + 1)
            AS sequence_ok
    FROM raw_order_payments GROUP BY ALL
)
SELECT order_id, items_total, paid_total, (paid_total - items_total)::DECIMAL(28, 2) AS difference,
    CASE WHEN items_total IS NULL THEN 'no_items' WHEN paid_total IS NULL THEN 'no_payments'
        WHEN difference = 0 THEN 'balanced' WHEN difference > 0 THEN 'overpaid'
        ELSE 'underpaid' END AS outcome,
    sequence_ok
FROM costs FULL JOIN payments USING (order_id) WHERE order_id IS NOT NULL
