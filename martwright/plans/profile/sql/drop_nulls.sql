SELECT * FROM raw_products WHERE product_weight_g IS NOT NULL
