SELECT * FROM product_dimension
