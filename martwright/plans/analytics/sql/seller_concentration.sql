WITH sales AS (
    SELECT seller_id, coalesce(sum(price), 0)::DECIMAL(28, 2) AS revenue
    FROM raw_order_items WHERE seller_id IS NOT NULL GROUP BY ALL
)
SELECT seller_id, row_number() OVER ranking AS position, revenue,
    (sum(revenue) OVER ranking)::DECIMAL(28, 2) AS cumulative_revenue,
    cumulative_revenue::DOUBLE / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM sales WINDOW ranking AS (ORDER BY revenue DESC, seller_id)
