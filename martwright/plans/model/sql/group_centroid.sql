SELECT zip_code_prefix, city, state, avg(lat) AS lat, avg(lng) AS lng FROM points
WHERE zip_code_prefix IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL GROUP BY ALL
