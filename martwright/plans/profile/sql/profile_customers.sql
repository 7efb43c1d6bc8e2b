SELECT * EXCLUDE (table_name) FROM report_rows
WHERE table_name = 'raw_customers'
    AND (section <> 'unique' OR column_name IN ('customer_id', 'customer_unique_id'))
    AND (section <> 'counts' OR column_name IN ('customer_city', 'customer_state'))
