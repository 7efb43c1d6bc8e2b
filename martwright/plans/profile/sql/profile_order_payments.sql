SELECT * EXCLUDE (table_name) FROM report_rows
WHERE table_name = 'raw_order_payments'
    AND (section <> 'unique' OR column_name IN ('order_id', 'payment_sequential'))
    AND (section <> 'counts' OR column_name IN ('payment_type'))
UNION ALL
SELECT 'duplicates', 'order_id,payment_sequential', 'extra_rows',
    count(*) - count(DISTINCT (order_id, payment_sequential)), NULL
FROM raw_order_payments
