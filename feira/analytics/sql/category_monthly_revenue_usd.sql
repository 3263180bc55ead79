-- Delivered revenue per month and English category, in reais and dollars.
WITH rates AS (
    SELECT rate_date, arg_max(exchange_rate, line_no) AS exchange_rate FROM exchange_rates
    WHERE source_currency = 'BRL' AND target_currency = 'USD' AND rate_date IS NOT NULL AND isfinite(exchange_rate)
        AND exchange_rate > 0
    GROUP BY rate_date
),
lines AS (
    SELECT order_id, price, order_purchase_timestamp::DATE AS purchase_date,
        coalesce(product_category_name_english, product_category_name, 'unknown') AS category
    FROM (SELECT DISTINCT * FROM order_items) JOIN (SELECT DISTINCT * FROM raw_orders) USING (order_id)
    LEFT JOIN products USING (product_id) LEFT JOIN category_translation USING (product_category_name)
    WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
)
SELECT date_trunc('month', purchase_date)::DATE AS purchase_month, category, count(*) AS item_count,
    count(DISTINCT order_id) AS order_count, coalesce(sum(price), 0)::DECIMAL(38, 2) AS revenue_brl,
    coalesce(sum(price * exchange_rate), 0) AS revenue_usd, count(*) - count(exchange_rate) AS unconverted_items
FROM lines ASOF LEFT JOIN rates ON purchase_date >= rate_date
GROUP BY ALL
