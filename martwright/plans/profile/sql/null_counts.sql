SELECT column_name, non_null, nulls FROM column_counts WHERE table_name = 'raw_order_reviews'
