SELECT column_name, value, n_rows, row_number() OVER (ORDER BY value::BIGINT) AS position
FROM frequencies WHERE column_name = 'review_score'
