SELECT column_name, value, n_rows,
    if(column_name = 'review_score',
        row_number() OVER (PARTITION BY column_name ORDER BY try_cast(value AS BIGINT)), position)
        AS position
FROM frequencies
WHERE table_name <> 'raw_translation' AND column_name SIMILAR TO
    'order_status|payment_type|review_score|product_category_name|.*_city|.*_state'
