WITH persons AS (
    SELECT customer_unique_id,
        (max(max(order_purchase_timestamp::DATE)) OVER () - max(order_purchase_timestamp::DATE))
            ::INTEGER AS recency_days,
        count(*) AS n_orders, coalesce(sum(total_payment_value), 0)::DECIMAL(28, 2) AS total_paid
    FROM person_orders LEFT JOIN payment_totals USING (order_id) GROUP BY customer_unique_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY -recency_days) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY total_paid) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM persons
