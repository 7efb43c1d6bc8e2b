SELECT c.*, lat, lng FROM raw_customers c
LEFT JOIN locations ON customer_zip_code_prefix = zip_code_prefix
    AND customer_city = city AND customer_state = state
