WITH refreshed AS (
    SELECT price, updated_at, date_trunc('month', o.order_purchase_timestamp)::DATE AS first_month,
        date_trunc('month', if(updated_at IS NULL, o.order_purchase_timestamp,
            u.order_purchase_timestamp))::DATE AS purchase_month,
        if(updated_at IS NULL, o.order_status, u.order_status) AS order_status
    FROM raw_order_items
    LEFT JOIN first_orders o USING (order_id) LEFT JOIN last_order_updates u USING (order_id)
)
SELECT purchase_month, order_status, count(*) AS n_items,
    coalesce(sum(price), 0)::DECIMAL(28, 2) AS price_total, count(updated_at) AS n_updated,
    count(*) FILTER (purchase_month IS DISTINCT FROM first_month) AS n_moved_in
FROM refreshed GROUP BY ALL
