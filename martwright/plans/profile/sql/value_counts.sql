SELECT column_name, value, n_rows FROM frequencies WHERE column_name = 'payment_type'
