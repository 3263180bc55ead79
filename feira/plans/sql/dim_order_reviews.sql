-- Every review with placeholders made null, the message on one line and typed times.
SELECT review_id, order_id, review_score,
    nullif(review_comment_title, 'NaN') AS review_comment_title,
    replace(nullif(review_comment_message, 'NaN'), chr(10), ' ') AS review_comment_message,
    CASE WHEN regexp_full_match(review_creation_date, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?')
        AND review_creation_date >= '0001' THEN TRY_CAST(review_creation_date AS TIMESTAMP) END AS review_creation_date,
    CASE WHEN regexp_full_match(review_answer_timestamp, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?')
        AND review_answer_timestamp >= '0001'
        THEN TRY_CAST(review_answer_timestamp AS TIMESTAMP) END AS review_answer_timestamp
FROM order_reviews
