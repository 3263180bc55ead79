-- Purchased, open and overdue orders at the end of every day.
WITH live AS (
    SELECT order_purchase_timestamp::DATE AS purchased, order_delivered_customer_date::DATE AS delivered,
        order_estimated_delivery_date::DATE AS promised
    FROM (SELECT DISTINCT * FROM raw_orders)
    WHERE order_purchase_timestamp IS NOT NULL AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
),
calendar AS (SELECT unnest(generate_series(min(purchased), max(purchased), INTERVAL 1 DAY))::DATE AS calendar_day
    FROM live)
SELECT calendar_day, count(*) FILTER (purchased = calendar_day) AS purchased_count,
    count(*) FILTER (delivered IS NULL OR delivered > calendar_day) AS open_count,
    count(*) FILTER ((delivered IS NULL OR delivered > calendar_day) AND promised < calendar_day) AS overdue_count
FROM calendar JOIN live ON purchased <= calendar_day
GROUP BY calendar_day
