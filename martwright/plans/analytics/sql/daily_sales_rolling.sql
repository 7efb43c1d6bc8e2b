WITH days AS (
    SELECT customer_state, purchase_date, count(*) AS n_items,
        coalesce(sum(price), 0)::DECIMAL(28, 2) AS revenue
    FROM sold_items WHERE purchase_date IS NOT NULL GROUP BY ALL
)
SELECT d.*,
    sum(if(d.purchase_date - e.purchase_date < 7, e.revenue, 0))::DECIMAL(28, 2) AS revenue_7d,
    sum(e.revenue)::DECIMAL(28, 2) AS revenue_28d,
    (revenue_7d - sum(if(d.purchase_date - e.purchase_date BETWEEN 7 AND 13, e.revenue, 0)))
        ::DECIMAL(28, 2) AS weekly_change
FROM days d JOIN days e ON d.customer_state IS NOT DISTINCT FROM e.customer_state
    AND d.purchase_date - e.purchase_date BETWEEN 0 AND 27
GROUP BY d.customer_state, d.purchase_date, d.n_items, d.revenue
