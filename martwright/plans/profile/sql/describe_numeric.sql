SELECT * EXCLUDE (table_name) FROM numeric_statistics WHERE table_name = 'raw_order_items'
