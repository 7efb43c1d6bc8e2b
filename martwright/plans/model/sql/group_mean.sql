SELECT order_id, avg(review_score) AS mean_review_score
FROM raw_order_reviews WHERE order_id IS NOT NULL GROUP BY ALL
