SELECT * FROM seller_dimension
