WITH payments AS (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS bought,
        greatest(payment_installments, 1) AS wanted,
        wanted <= date_diff('month', bought, DATE '9999-12-01') + 1 AS fits,
        if(fits, bought, NULL) AS purchase_month, if(fits, wanted, 1) AS n,
        (payment_value::DECIMAL(28, 2) * 100)::HUGEINT AS cents
    FROM raw_order_payments LEFT JOIN first_orders USING (order_id) WHERE payment_value IS NOT NULL
),
months AS (
    SELECT purchase_month, (purchase_month + to_months(part::INTEGER))::DATE AS due_month,
        count(*) AS n_parts,
        (sum(cents // n + if(part = 0, cents % n, 0))::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2)
            AS due_total
    FROM (SELECT *, unnest(range(n)) AS part FROM payments) GROUP BY ALL
)
SELECT *, (sum(due_total) OVER (PARTITION BY purchase_month ORDER BY due_month DESC) - due_total)
    ::DECIMAL(28, 2) AS outstanding
FROM months
