SELECT row_number() OVER (ORDER BY row_seq)::INTEGER AS position, * EXCLUDE (row_seq)
FROM raw_orders QUALIFY position <= 5
