WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, product_category_name AS category
    FROM baskets JOIN first_products USING (product_id) WHERE product_category_name IS NOT NULL
),
subsets (order_id, categories) AS (
    SELECT order_id, [category] FROM members
    UNION ALL
    SELECT order_id, list_append(categories, category) FROM subsets JOIN members USING (order_id)
    WHERE category > categories[-1]
)
SELECT categories, len(categories)::INTEGER AS set_size, count(*) AS n_orders,
    count(*) / n_baskets AS support
FROM subsets, (SELECT count(DISTINCT order_id) AS n_baskets FROM members)
GROUP BY categories, n_baskets HAVING n_orders >= 3 AND n_orders * 1000 >= n_baskets
