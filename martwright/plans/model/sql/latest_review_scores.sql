SELECT * FROM review_scores
