-- The terms that the statements of the incremental jobs share.
WITH
last_order_updates AS (
    SELECT * FROM order_updates WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_seq DESC) = 1
),
dated_seller_updates AS (
    SELECT * FROM seller_updates WHERE seller_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY seller_id, updated_at ORDER BY update_seq DESC) = 1
)
