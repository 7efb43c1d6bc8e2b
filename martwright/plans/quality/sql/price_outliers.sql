WITH priced AS (
    SELECT row_seq, product_id, product_category_name, price,
        quantile_cont(price::DECIMAL(24, 4), [0.25, 0.75])
            OVER (PARTITION BY product_category_name) AS q
    FROM raw_order_items LEFT JOIN first_products USING (product_id) WHERE price IS NOT NULL
)
SELECT * EXCLUDE (q), q[1]::DOUBLE AS q1, q[2]::DOUBLE AS q3 FROM priced
WHERE price < q[1] - 3 * (q[2] - q[1]) OR price > q[2] + 3 * (q[2] - q[1])
