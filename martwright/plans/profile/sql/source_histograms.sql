SELECT * EXCLUDE (table_name) FROM histograms
