-- Repeat buyers whose last delivered order was purchased before July 2024.
WITH paid AS (SELECT order_id, sum(payment_value) AS amount FROM (SELECT DISTINCT * FROM order_payments)
    GROUP BY order_id),
sales AS (
    SELECT order_id, order_purchase_timestamp AS purchased, amount,
        lower(regexp_replace(email, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS email,
        regexp_replace(real_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS real_name,
        regexp_replace(phone_number, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS phone_number
    FROM (SELECT DISTINCT * FROM raw_orders) JOIN customer_pii USING (customer_id) LEFT JOIN paid USING (order_id)
    WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
)
SELECT email, first(real_name ORDER BY purchased DESC, order_id DESC) AS real_name,
    first(phone_number ORDER BY purchased DESC, order_id DESC) AS phone_number,
    count(*) AS order_count, max(purchased) AS last_purchase_at, coalesce(sum(amount), 0)::DECIMAL(38, 2) AS total_paid
FROM sales WHERE email <> ''
GROUP BY email HAVING count(*) >= 2 AND max(purchased) < TIMESTAMP '2024-07-01'
