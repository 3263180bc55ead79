-- Delivery time and punctuality per customer state and purchase month.
WITH deliveries AS (
    SELECT upper(regexp_replace(customer_state, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS customer_state,
        date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
        (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000 AS days,
        order_delivered_customer_date::DATE AS delivered, order_estimated_delivery_date::DATE AS promised
    FROM (SELECT DISTINCT * FROM raw_orders) LEFT JOIN raw_customers USING (customer_id)
    WHERE order_delivered_customer_date >= order_purchase_timestamp
)
SELECT customer_state, purchase_month, count(*) AS order_count, avg(days) AS mean_days, median(days) AS median_days,
    count(promised) AS promised_count, count(*) FILTER (delivered > promised) AS late_count,
    late_count / nullif(promised_count, 0) AS late_share
FROM deliveries GROUP BY customer_state, purchase_month
