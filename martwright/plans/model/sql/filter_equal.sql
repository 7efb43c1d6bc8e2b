SELECT * FROM latest_reviews
