SELECT *, row_number() OVER (ORDER BY row_seq) AS customer_key FROM raw_customers
