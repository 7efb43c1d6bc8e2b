-- DuckDB cannot decompose text; stripping accents gives the same result for Latin letters.
WITH mentions (state, city) AS (
    SELECT geolocation_state, geolocation_city FROM raw_geolocation
    UNION ALL SELECT customer_state, customer_city FROM raw_customers
    UNION ALL SELECT seller_state, seller_city FROM raw_sellers
),
spellings AS (
    SELECT state, city, count(*) AS n_rows,
        trim(regexp_replace(strip_accents(lower(city)), '[ \t\r\n]+', ' ', 'g'), ' ') AS folded_city
    FROM mentions WHERE state IS NOT NULL AND city IS NOT NULL GROUP BY state, city
)
SELECT *, count(*) OVER (PARTITION BY state, folded_city) AS n_spellings,
    first(city) OVER (PARTITION BY state, folded_city ORDER BY n_rows DESC, city) AS preferred_city
FROM spellings
