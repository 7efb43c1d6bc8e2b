SELECT * FROM order_statistics
