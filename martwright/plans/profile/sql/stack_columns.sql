SELECT row_seq, column_name, moment AS value FROM source_cells
WHERE table_name = 'raw_order_reviews' AND moment IS NOT NULL
