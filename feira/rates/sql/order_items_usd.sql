-- Every order line at the latest rate on or before its purchase day.
WITH rates AS (
    SELECT rate_date, arg_max(exchange_rate, line_no) AS exchange_rate FROM exchange_rates
    WHERE source_currency = 'BRL' AND target_currency = 'USD' AND rate_date IS NOT NULL AND isfinite(exchange_rate)
        AND exchange_rate > 0
    GROUP BY rate_date
),
lines AS (
    SELECT *, order_purchase_timestamp::DATE AS purchase_date
    FROM (SELECT DISTINCT * FROM order_items) LEFT JOIN (SELECT DISTINCT * FROM raw_orders) USING (order_id)
)
SELECT order_id, order_item_id, purchase_date, rate_date, exchange_rate,
    price * exchange_rate AS price_usd, freight_value * exchange_rate AS freight_usd
FROM lines ASOF LEFT JOIN rates ON purchase_date >= rate_date
