WITH usable AS (SELECT * FROM distinct_points WHERE isfinite(lat) AND isfinite(lng)),
matches AS (
    SELECT customer_id, 1 AS preference, lat, lng FROM first_customers JOIN usable
        ON customer_zip_code_prefix = zip_code_prefix
        AND customer_city = city AND customer_state = state
    UNION ALL
    SELECT customer_id, 2, lat, lng FROM first_customers JOIN usable
        ON customer_zip_code_prefix = zip_code_prefix
    UNION ALL
    SELECT customer_id, 3, lat, lng FROM first_customers JOIN usable
        ON customer_city = city AND customer_state = state
    UNION ALL
    SELECT customer_id, 4, NULL, NULL FROM first_customers
)
SELECT customer_id, ['exact', 'zip', 'city', 'none'][preference] AS match_level,
    count(lat) AS n_points, avg(lat) AS lat, avg(lng) AS lng
FROM matches GROUP BY customer_id, preference
QUALIFY preference = min(preference) OVER (PARTITION BY customer_id)
