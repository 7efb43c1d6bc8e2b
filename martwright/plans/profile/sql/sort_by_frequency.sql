SELECT * EXCLUDE (table_name) FROM frequencies WHERE column_name = 'customer_city'
