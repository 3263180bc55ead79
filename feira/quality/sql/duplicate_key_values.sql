-- Keys held by several rows, and how many different rows hold them.
WITH keyed(table_name, key_value, version) AS (
    SELECT 'raw_orders', order_id, to_json(t) FROM raw_orders AS t
    UNION ALL SELECT 'order_items', order_id || '-' || order_item_id, to_json(t) FROM order_items AS t
    UNION ALL SELECT 'order_payments', order_id || '-' || payment_sequential, to_json(t) FROM order_payments AS t
    UNION ALL SELECT 'order_reviews', review_id, to_json(t) FROM (SELECT * EXCLUDE (line_no) FROM order_reviews) AS t
    UNION ALL SELECT 'exchange_rates', rate_date::VARCHAR, to_json(t)
    FROM (SELECT * EXCLUDE (line_no) FROM exchange_rates) AS t
)
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT version) AS version_count
FROM keyed WHERE key_value IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
