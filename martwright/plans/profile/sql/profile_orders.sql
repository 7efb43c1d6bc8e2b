SELECT * EXCLUDE (table_name) FROM report_rows
WHERE table_name = 'raw_orders'
    AND (section <> 'unique' OR column_name IN ('order_id'))
    AND (section <> 'counts' OR column_name IN ('order_status'))
UNION ALL
SELECT 'range', 'order_purchase_timestamp,order_delivered_customer_date', unnest(['min', 'max']),
    NULL, unnest([min(value)[:19], max(value)[:19]])
FROM source_cells
WHERE column_name IN ('order_purchase_timestamp', 'order_delivered_customer_date')
