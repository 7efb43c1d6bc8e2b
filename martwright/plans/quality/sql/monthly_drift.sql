WITH amounts AS (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
        unnest(['price', 'freight_value']) AS column_name, unnest([price, freight_value]) AS amount
    FROM raw_order_items JOIN first_orders USING (order_id)
    WHERE order_purchase_timestamp IS NOT NULL
),
pooled AS (
    SELECT column_name, purchase_month, amount, amount AS now, NULL AS earlier FROM amounts
    UNION ALL
    SELECT column_name, (purchase_month + INTERVAL 1 MONTH)::DATE, amount, NULL, amount FROM amounts
),
shares AS (
    SELECT *, count(now) OVER so_far / nullif(count(now) OVER in_all, 0)
        - count(earlier) OVER so_far / nullif(count(earlier) OVER in_all, 0) AS gap
    FROM pooled WHERE amount IS NOT NULL
    WINDOW in_all AS (PARTITION BY column_name, purchase_month), so_far AS (in_all ORDER BY amount)
)
SELECT column_name, purchase_month, count(now) AS n_values, avg(now) AS mean_value,
    max(abs(gap)) AS ks_distance
FROM shares GROUP BY ALL HAVING n_values > 0
