SELECT * FROM translated_products
