-- The rows of each source and day, against the median of the same weekday in the four weeks before.
WITH times AS (
    SELECT 'raw_orders' AS table_name, order_purchase_timestamp::DATE AS row_date FROM raw_orders
    UNION ALL SELECT 'order_reviews', TRY_CAST(review_answer_timestamp AS TIMESTAMP)::DATE FROM order_reviews
        WHERE regexp_full_match(review_answer_timestamp, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?')
            AND review_answer_timestamp >= '0001'
    UNION ALL SELECT 'exchange_rates', rate_date FROM exchange_rates
    UNION ALL SELECT 'rate_payloads', fetched_at::DATE FROM rate_payloads WHERE http_status = 200
), counts AS (
    SELECT table_name, row_date, count(*) AS found FROM times WHERE row_date IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT table_name,
        unnest(generate_series(min(row_date), greatest(max(row_date), DATE '2024-12-31'), INTERVAL 1 DAY))::DATE
            AS row_date
    FROM counts GROUP BY table_name
), days AS (
    SELECT table_name, row_date, coalesce(found, 0) AS row_count,
        median(coalesce(found, 0)::DOUBLE) OVER (
            PARTITION BY table_name, dayofweek(row_date) ORDER BY row_date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
        ) AS usual_rows
    FROM calendar LEFT JOIN counts USING (table_name, row_date)
)
SELECT *,
    CASE WHEN usual_rows IS NULL THEN 'no_history'
        WHEN abs(row_count - usual_rows) <= 4 * sqrt(usual_rows + 1) THEN 'normal'
        WHEN 1.5 * row_count < usual_rows THEN 'drop'
        WHEN row_count > 1.5 * usual_rows THEN 'spike'
        ELSE 'normal' END AS verdict
FROM days
