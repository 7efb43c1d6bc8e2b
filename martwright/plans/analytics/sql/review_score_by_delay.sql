SELECT (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INTEGER
        AS days_late,
    count(*) AS n_orders, count(average_review_score) AS n_scored,
    avg(average_review_score) AS mean_score, avg((average_review_score <= 2)::INTEGER) AS low_share
FROM first_orders LEFT JOIN review_scores USING (order_id) GROUP BY ALL
