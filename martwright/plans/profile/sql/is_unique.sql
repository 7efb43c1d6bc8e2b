SELECT column_name, is_unique FROM column_counts WHERE table_name = 'raw_customers'
