WITH answered AS (
    SELECT order_id, review_score, epoch_us(review_answer_timestamp) AS moment,
        moment = min(moment) OVER (PARTITION BY order_id) AS is_first
    FROM raw_order_reviews
)
SELECT order_id, count(DISTINCT moment) - 1 AS n_follow_ups,
    avg(review_score) FILTER (is_first) AS first_score, average_review_score AS latest_score,
    latest_score - first_score AS score_change,
    (max(moment) - min(moment)) / 86400e6 AS days_to_latest
FROM answered JOIN review_scores USING (order_id)
GROUP BY order_id, average_review_score HAVING n_follow_ups > 0
