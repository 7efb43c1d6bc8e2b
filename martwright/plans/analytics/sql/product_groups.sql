WITH RECURSIVE links (product_id, other) AS (
    SELECT product_a, product_b FROM product_pairs
    UNION ALL SELECT product_b, product_a FROM product_pairs
),
reached (product_id, origin) AS (
    SELECT product_id, product_id FROM raw_order_items WHERE product_id IS NOT NULL
    UNION
    SELECT other, origin FROM reached JOIN links USING (product_id) WHERE origin < other
)
SELECT product_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY product_id
