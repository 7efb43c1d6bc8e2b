SELECT * FROM raw_customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_seq) = 1
