SELECT (floor(2 * 6371 * asin(sqrt(sin(radians(c.lat - s.lat) / 2) ** 2
        + cos(radians(c.lat)) * cos(radians(s.lat)) * sin(radians(c.lng - s.lng) / 2) ** 2)) / 100)
        * 100)::INTEGER AS band_km,
    count(*) AS n_items, avg(freight_value) AS mean_freight,
    coalesce(sum(freight_value), 0)::DECIMAL(28, 2) AS freight_total,
    coalesce(sum(price), 0)::DECIMAL(28, 2) AS price_total
FROM sold_items
LEFT JOIN located_customers c USING (customer_id) LEFT JOIN located_sellers s USING (seller_id)
GROUP BY ALL
