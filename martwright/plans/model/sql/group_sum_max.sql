SELECT payment_type, coalesce(sum(payment_value), 0)::DECIMAL(28, 2) AS total_payment_value,
    max(payment_installments) AS payment_installments
FROM raw_order_payments WHERE payment_type IS NOT NULL GROUP BY ALL
