SELECT * EXCLUDE (table_name) FROM report_rows
WHERE table_name = 'raw_products'
    AND (section <> 'unique' OR column_name IN ('product_id'))
    AND (section <> 'counts' OR column_name IN ('product_category_name'))
