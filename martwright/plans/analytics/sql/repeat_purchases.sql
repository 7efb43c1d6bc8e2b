WITH steps AS (
    SELECT customer_unique_id, order_purchase_timestamp AS bought, total_payment_value,
        row_number() OVER timeline AS number,
        (epoch_us(bought) - lag(epoch_us(bought)) OVER timeline) / 86400e6 AS gap
    FROM person_orders LEFT JOIN payment_totals USING (order_id)
    WINDOW timeline AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)
)
SELECT customer_unique_id, count(*) AS n_orders, min(bought) AS first_purchase,
    max(bought) AS last_purchase, max(gap) FILTER (number = 2) AS days_to_second,
    max(gap) AS longest_gap_days,
    coalesce(sum(total_payment_value), 0)::DECIMAL(28, 2) AS total_paid
FROM steps GROUP BY ALL
