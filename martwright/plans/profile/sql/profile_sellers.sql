SELECT * EXCLUDE (table_name) FROM report_rows
WHERE table_name = 'raw_sellers'
    AND (section <> 'unique' OR column_name IN ('seller_id'))
    AND (section <> 'counts' OR column_name IN ('seller_city', 'seller_state'))
