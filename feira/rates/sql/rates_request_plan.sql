-- The span of all purchases in chunks of 91 days, with their orders and unrated weekdays.
WITH span AS (SELECT min(order_purchase_timestamp)::DATE AS first_day, max(order_purchase_timestamp)::DATE AS last_day
    FROM raw_orders),
starts AS (SELECT unnest(generate_series(first_day, last_day, INTERVAL 91 DAY))::DATE AS chunk_start, last_day
    FROM span),
chunks AS (SELECT row_number() OVER (ORDER BY chunk_start) AS chunk_no, chunk_start,
    least(chunk_start + 90, last_day) AS chunk_end FROM starts),
days AS (SELECT chunk_no, unnest(generate_series(chunk_start, chunk_end, INTERVAL 1 DAY))::DATE AS day FROM chunks)
SELECT chunks.*,
    (SELECT count(DISTINCT order_id) FROM raw_orders
        WHERE order_purchase_timestamp::DATE BETWEEN chunk_start AND chunk_end) AS order_count,
    (SELECT count(*) FROM days WHERE days.chunk_no = chunks.chunk_no AND isodow(day) <= 5 AND NOT EXISTS (
        SELECT 1 FROM exchange_rates
        WHERE rate_date = day AND source_currency = 'BRL' AND target_currency = 'USD' AND exchange_rate IS NOT NULL
    )) AS missing_weekdays
FROM chunks
