WITH centred AS (
    SELECT min(row_seq) AS first_row_seq, zip_code_prefix, lat, lng,
        median(lat) OVER (PARTITION BY zip_code_prefix) AS centre_lat,
        median(lng) OVER (PARTITION BY zip_code_prefix) AS centre_lng
    FROM points WHERE zip_code_prefix IS NOT NULL AND isfinite(lat) AND isfinite(lng)
    GROUP BY zip_code_prefix, lat, lng
)
SELECT *, 2 * 6371 * asin(sqrt(least(1, sin(radians(lat - centre_lat) / 2) ** 2
    + cos(radians(lat)) * cos(radians(centre_lat)) * sin(radians(lng - centre_lng) / 2) ** 2)))
    AS distance_km
FROM centred WHERE distance_km > 50
