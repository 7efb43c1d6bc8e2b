WITH changes AS (
    SELECT *, (seller_zip_code_prefix, seller_city, seller_state) AS address
    FROM (SELECT * FROM first_sellers UNION ALL BY NAME FROM dated_seller_updates)
    QUALIFY address IS DISTINCT FROM
        lag(address) OVER (PARTITION BY seller_id ORDER BY updated_at NULLS FIRST)
)
SELECT seller_id, row_number() OVER timeline AS version, seller_zip_code_prefix, seller_city,
    seller_state, updated_at AS valid_from, lead(updated_at) OVER timeline AS valid_to,
    valid_to IS NULL AS is_current
FROM changes WINDOW timeline AS (PARTITION BY seller_id ORDER BY updated_at NULLS FIRST)
