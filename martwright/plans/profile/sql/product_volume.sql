SELECT row_seq, product_id,
    product_length_cm::DOUBLE * product_height_cm * product_width_cm AS volume
FROM raw_products
