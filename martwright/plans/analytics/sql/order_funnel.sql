WITH timed AS (
    SELECT *,
        (epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp)) / 3600e6 AS approval,
        (epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at)) / 3600e6 AS handling,
        (epoch_us(order_delivered_customer_date) - epoch_us(order_delivered_carrier_date)) / 3600e6
            AS transit
    FROM first_orders
)
SELECT date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month, count(*) AS n_orders,
    count(order_approved_at) AS n_approved, count(order_delivered_carrier_date) AS n_shipped,
    count(order_delivered_customer_date) AS n_delivered,
    median(approval) FILTER (approval >= 0) AS median_approval_hours,
    median(handling) FILTER (handling >= 0) AS median_handling_hours,
    median(transit) FILTER (transit >= 0) AS median_transit_hours
FROM timed GROUP BY ALL
