SELECT row_seq, texts[1] AS review_id, texts[2] AS order_id, texts[3]::BIGINT AS review_score,
    texts[4] AS review_comment_title, texts[5] AS review_comment_message,
    texts[6]::TIMESTAMP AS review_creation_date, texts[7]::TIMESTAMP AS review_answer_timestamp
FROM checked_records WHERE source_name = 'raw_order_reviews' AND reason IS NULL
