WITH dated AS (
    SELECT customer_unique_id, date_trunc('month', order_purchase_timestamp)::DATE AS bought,
        min(bought) OVER (PARTITION BY customer_unique_id) AS cohort_month
    FROM person_orders
),
sizes AS (
    SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size FROM dated GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, bought)::INTEGER AS months_since,
    count(DISTINCT customer_unique_id) AS n_persons, count(*) AS n_orders, cohort_size,
    n_persons / cohort_size AS retention
FROM dated JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
