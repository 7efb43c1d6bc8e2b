WITH numbered (table_name, position, names, texts, numbers) AS (
    SELECT 'geolocation_cleaned', row_number() OVER (ORDER BY zip_code_prefix, city, state),
        ['zip_code_prefix', 'city', 'state', 'lat', 'lng'], [NULL, city, state],
        [zip_code_prefix, NULL, NULL, lat, lng]
    FROM locations
    UNION ALL
    SELECT 'payments_agg', row_number() OVER (ORDER BY order_id),
        ['order_id', 'total_payment_value', 'payment_installments'], [order_id],
        [NULL, total_payment_value::DOUBLE, payment_installments]
    FROM payment_totals
    UNION ALL
    SELECT 'latest_review_scores', row_number() OVER (ORDER BY order_id),
        ['order_id', 'average_review_score'], [order_id], [NULL, average_review_score]
    FROM review_scores
)
SELECT table_name, position::INTEGER AS position, unnest(names) AS column_name,
    unnest(texts) AS value_text, unnest(numbers) AS value_num
FROM numbered WHERE position <= 5
