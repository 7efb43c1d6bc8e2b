SELECT * EXCLUDE (table_name) FROM histograms WHERE column_name = 'price'
