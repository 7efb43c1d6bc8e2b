WITH priced AS (
    SELECT row_seq, order_id, (total_payment_value * 100)::HUGEINT AS cents,
        (greatest(coalesce(price, 0)::DECIMAL(28, 2) + coalesce(freight_value, 0), 0) * 100)
            ::HUGEINT AS worth
    FROM raw_order_items LEFT JOIN payment_totals USING (order_id)
),
weighed AS (
    SELECT *, if(sum(worth) OVER (PARTITION BY order_id) = 0, 1, worth) AS weight FROM priced
),
shares AS (
    SELECT *, sum(weight) OVER (PARTITION BY order_id) AS whole,
        (cents * weight % whole + whole) % whole AS lost, (cents * weight - lost) // whole AS share
    FROM weighed
)
SELECT row_seq, order_id,
    ((share + (row_number() OVER (PARTITION BY order_id ORDER BY lost DESC, row_seq)
        <= cents - sum(share) OVER (PARTITION BY order_id))::INTEGER)::DECIMAL(30, 0) * 0.01)
        ::DECIMAL(28, 2) AS allocated_value
FROM shares
