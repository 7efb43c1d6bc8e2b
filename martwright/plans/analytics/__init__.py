"""Business reports on sales, sellers, customers, deliveries, reviews and baskets.

Item, payment and review rows are not deduplicated or filtered by order status.
"""
