SELECT * EXCLUDE (table_name) FROM report_rows
WHERE table_name = 'raw_order_reviews'
    AND (section <> 'unique' OR column_name IN ('review_id', 'order_id'))
    AND (section <> 'counts' OR column_name IN ('review_score'))
UNION ALL
SELECT 'duplicates', 'review_id,order_id', 'extra_rows',
    count(*) - count(DISTINCT (review_id, order_id)), NULL
FROM raw_order_reviews
UNION ALL
SELECT 'range', 'review_creation_date,review_answer_timestamp', unnest(['min', 'max']),
    NULL, unnest([min(value)[:19], max(value)[:19]])
FROM source_cells
WHERE column_name IN ('review_creation_date', 'review_answer_timestamp')
