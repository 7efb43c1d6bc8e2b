SELECT column_name, position, data_type, non_null FROM column_counts
WHERE table_name = 'raw_products'
