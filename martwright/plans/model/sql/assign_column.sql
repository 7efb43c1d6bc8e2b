SELECT *, (price::DECIMAL(19, 2) + freight_value)::DECIMAL(19, 2) AS item_total FROM raw_order_items
