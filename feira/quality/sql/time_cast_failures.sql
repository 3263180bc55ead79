-- Time texts that name no real time in an accepted form.
WITH texts(table_name, column_name, raw_value, order_id) AS (
    SELECT 'order_items', 'shipping_limit_date', shipping_limit_date, order_id FROM order_items
    UNION ALL SELECT 'order_reviews', 'review_creation_date', review_creation_date, order_id FROM order_reviews
    UNION ALL SELECT 'order_reviews', 'review_answer_timestamp', review_answer_timestamp, order_id FROM order_reviews
)
SELECT table_name, column_name, raw_value, count(*) AS row_count, min(order_id) AS first_order_id
FROM texts
WHERE raw_value IS NOT NULL
    AND CASE WHEN regexp_full_match(raw_value, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?') AND raw_value >= '0001'
        THEN TRY_CAST(raw_value AS TIMESTAMP) END IS NULL
GROUP BY ALL
