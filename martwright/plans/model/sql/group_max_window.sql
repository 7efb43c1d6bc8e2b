SELECT *, if(order_id IS NULL, NULL, max(review_answer_timestamp) OVER (PARTITION BY order_id))
    AS latest_answer
FROM raw_order_reviews
