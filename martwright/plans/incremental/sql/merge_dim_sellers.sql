WITH keys AS (
    SELECT seller_key, seller_id FROM seller_dimension
    UNION ALL
    SELECT (SELECT coalesce(max(seller_key), 0) FROM seller_dimension)
        + row_number() OVER (ORDER BY min(update_seq)), seller_id
    FROM seller_updates ANTI JOIN raw_sellers USING (seller_id)
    WHERE seller_id IS NOT NULL GROUP BY seller_id
),
addresses AS (
    SELECT * FROM (SELECT * FROM seller_dimension UNION ALL BY NAME FROM dated_seller_updates)
    QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY updated_at DESC NULLS LAST) = 1
)
SELECT k.*, seller_zip_code_prefix, seller_city, seller_state, l.lat, l.lng
FROM keys k JOIN addresses a ON k.seller_id IS NOT DISTINCT FROM a.seller_id
LEFT JOIN locations l ON seller_zip_code_prefix = zip_code_prefix
    AND seller_city = city AND seller_state = state
