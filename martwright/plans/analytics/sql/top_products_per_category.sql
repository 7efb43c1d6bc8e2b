WITH sales AS (
    SELECT category, product_id, count(*) AS n_items,
        coalesce(sum(price), 0)::DECIMAL(28, 2) AS revenue
    FROM sold_items WHERE product_id IS NOT NULL GROUP BY ALL
)
SELECT category,
    row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id)::INTEGER
        AS position,
    product_id, n_items, revenue,
    revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY category), 0) AS revenue_share
FROM sales QUALIFY position <= 10
