WITH spans AS (
    SELECT order_purchase_timestamp::DATE AS opens, order_estimated_delivery_date::DATE AS promised,
        if(order_delivered_customer_date IS NULL, NULL,
            greatest(opens, order_delivered_customer_date::DATE)) AS closes
    FROM first_orders WHERE order_purchase_timestamp IS NOT NULL
        AND coalesce(order_status, '') NOT IN ('canceled', 'out_of_stock')
),
calendar AS (
    SELECT unnest(generate_series(min(opens), max(greatest(opens, closes)), INTERVAL 1 DAY))::DATE
        AS backlog_date
    FROM spans
)
SELECT backlog_date, count(*) FILTER (opens = backlog_date) AS n_opened,
    count(*) FILTER (closes = backlog_date) AS n_closed,
    count(*) FILTER (closes IS NULL OR closes > backlog_date) AS n_open,
    count(*) FILTER ((closes IS NULL OR closes > backlog_date) AND promised < backlog_date)
        AS n_overdue
FROM calendar JOIN spans ON opens <= backlog_date GROUP BY ALL
