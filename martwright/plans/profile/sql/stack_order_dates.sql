SELECT row_seq, order_id, column_name, moment AS value
FROM source_cells JOIN raw_orders USING (row_seq)
WHERE table_name = 'raw_orders' AND moment IS NOT NULL
