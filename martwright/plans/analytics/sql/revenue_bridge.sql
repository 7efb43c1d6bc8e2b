WITH sold AS (
    SELECT product_id, category, purchase_month, count(*) AS units, sum(price) AS revenue
    FROM sold_items
    WHERE product_id IS NOT NULL AND price IS NOT NULL AND purchase_month IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT purchase_month, coalesce(n.category, p.category) AS category, n.revenue,
        p.revenue AS previous, n.units * (p.revenue * 100)::HUGEINT AS worth,
        (sign(worth) * ((2 * abs(worth) + p.units) // (2 * p.units)))::DECIMAL(30, 0) * 0.01 AS base
    FROM sold n
    FULL JOIN (
        SELECT * REPLACE ((purchase_month + INTERVAL 1 MONTH)::DATE AS purchase_month) FROM sold
    ) p USING (product_id, purchase_month)
)
SELECT purchase_month, category, coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS revenue,
    coalesce(sum(previous), 0)::DECIMAL(28, 2) AS previous_revenue,
    coalesce(sum(c.revenue) FILTER (previous IS NULL), 0)::DECIMAL(28, 2) AS gained,
    coalesce(sum(previous) FILTER (c.revenue IS NULL), 0)::DECIMAL(28, 2) AS lost,
    coalesce(sum(c.revenue - base), 0)::DECIMAL(28, 2) AS price_effect,
    coalesce(sum(base - previous), 0)::DECIMAL(28, 2) AS volume_effect
FROM compared c WHERE purchase_month <= (SELECT max(purchase_month) FROM sold)
GROUP BY purchase_month, category
