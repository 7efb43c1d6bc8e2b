WITH popularity AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY ALL)
SELECT p.*, a.n AS n_a, b.n AS n_b,
    n_both * (SELECT count(DISTINCT order_id) FROM baskets) / (a.n * b.n) AS lift
FROM product_pairs p
JOIN popularity a ON product_a = a.product_id JOIN popularity b ON product_b = b.product_id
