SELECT * FROM item_fact
