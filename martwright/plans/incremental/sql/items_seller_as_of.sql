WITH items AS (
    SELECT row_seq, order_id, seller_id, order_purchase_timestamp AS purchased_at
    FROM raw_order_items LEFT JOIN first_orders USING (order_id)
),
addresses AS (
    SELECT *, 'opening' AS origin FROM first_sellers
    UNION ALL BY NAME SELECT *, 'update' AS origin FROM dated_seller_updates
)
SELECT i.*, seller_zip_code_prefix, seller_city, seller_state,
    coalesce(origin, 'none') AS address_source
FROM items i LEFT JOIN addresses a ON i.seller_id = a.seller_id
    AND coalesce(updated_at, '-infinity') <= coalesce(purchased_at, '-infinity')
QUALIFY row_number() OVER (PARTITION BY row_seq ORDER BY updated_at DESC NULLS LAST) = 1
