WITH distances AS (
    SELECT c.lat, c.lng, seller_id,
        2 * 6371 * asin(sqrt(least(1, sin(radians(c.lat - s.lat) / 2) ** 2
            + cos(radians(c.lat)) * cos(radians(s.lat)) * sin(radians(c.lng - s.lng) / 2) ** 2)))
            AS distance_km
    FROM (SELECT DISTINCT lat, lng FROM located_customers) c, located_sellers s
    QUALIFY row_number() OVER (PARTITION BY c.lat, c.lng ORDER BY distance_km, seller_id) = 1
)
SELECT customer_id, seller_id, distance_km
FROM located_customers LEFT JOIN distances USING (lat, lng)
