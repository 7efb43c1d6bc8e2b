WITH marked AS (
    SELECT *, (customer_zip_code_prefix, customer_city, customer_state) AS address,
        address IS DISTINCT FROM lag(address)
            OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)
            AS moved
    FROM person_orders
),
numbered AS (
    SELECT *, count(*) FILTER (moved)
        OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)
        AS version
    FROM marked
)
SELECT customer_unique_id, version, customer_zip_code_prefix, customer_city, customer_state,
    min(order_purchase_timestamp) AS valid_from,
    lead(valid_from) OVER (PARTITION BY customer_unique_id ORDER BY version) AS valid_to,
    count(*) AS n_orders, valid_to IS NULL AS is_current
FROM numbered
GROUP BY customer_unique_id, version, customer_zip_code_prefix, customer_city, customer_state
