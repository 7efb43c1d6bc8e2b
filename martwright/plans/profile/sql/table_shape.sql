SELECT count(*) AS n_rows, 7 AS n_columns FROM raw_order_items
