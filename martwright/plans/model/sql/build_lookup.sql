SELECT t.*, count(row_seq) AS n_products
FROM translations t LEFT JOIN raw_products USING (product_category_name) GROUP BY ALL
