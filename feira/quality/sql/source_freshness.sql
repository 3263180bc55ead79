-- The latest row of each source as of 2025-01-01, and whether it is under a day old.
WITH times(table_name, row_time) AS (
    SELECT 'raw_orders', order_purchase_timestamp FROM raw_orders
    UNION ALL SELECT 'order_reviews',
        CASE WHEN regexp_full_match(review_answer_timestamp, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?')
            AND review_answer_timestamp >= '0001' THEN TRY_CAST(review_answer_timestamp AS TIMESTAMP) END
        FROM order_reviews
    UNION ALL SELECT 'exchange_rates', rate_date::TIMESTAMP FROM exchange_rates
    UNION ALL SELECT 'rate_payloads', fetched_at FROM rate_payloads WHERE http_status = 200
    UNION ALL SELECT unnest(['raw_orders', 'order_reviews', 'exchange_rates', 'rate_payloads']), NULL
)
SELECT table_name, max(row_time) FILTER (row_time <= TIMESTAMP '2025-01-01') AS latest_at,
    (epoch_us(TIMESTAMP '2025-01-01') - epoch_us(latest_at)) // 1000000 AS age_seconds,
    count(*) FILTER (row_time BETWEEN TIMESTAMP '2024-12-31' AND TIMESTAMP '2025-01-01') AS recent_rows,
    count(*) FILTER (row_time > TIMESTAMP '2025-01-01') AS future_rows,
    CASE WHEN recent_rows > 0 THEN 'pass' ELSE 'warn' END AS status
FROM times GROUP BY table_name
