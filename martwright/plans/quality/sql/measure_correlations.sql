WITH measures AS (
    SELECT unnest(range(1, 7)) AS place, unnest(['price', 'freight_value', 'product_weight_g',
        'volume', 'product_photos_qty', 'product_description_lenght']) AS name
),
items AS (
    SELECT [price::DOUBLE, freight_value, product_weight_g,
        product_length_cm::DOUBLE * product_height_cm * product_width_cm, product_photos_qty,
        product_description_lenght] AS v
    FROM raw_order_items LEFT JOIN first_products USING (product_id)
)
SELECT a.name AS measure_a, b.name AS measure_b, count(v) AS n_pairs,
    if(count(DISTINCT v[a.place]) > 1 AND count(DISTINCT v[b.place]) > 1,
        corr(v[a.place], v[b.place]), NULL) AS correlation
FROM measures a JOIN measures b ON a.place < b.place
LEFT JOIN items ON v[a.place] IS NOT NULL AND v[b.place] IS NOT NULL
GROUP BY a.name, b.name
