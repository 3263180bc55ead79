-- Recency, frequency and spending of each buyer as of 2025-01-01, each scored from 1 to 5.
WITH people AS (
    SELECT * FROM (SELECT customer_id,
        lower(regexp_replace(email, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS email FROM customer_pii)
    WHERE email <> ''
),
paid AS (SELECT order_id, sum(payment_value) AS amount FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id),
buyers AS (
    SELECT sha256(email) AS email_id, DATE '2025-01-01' - max(order_purchase_timestamp)::DATE AS recency_days,
        count(*) AS frequency, coalesce(sum(amount), 0)::DECIMAL(38, 2) AS monetary
    FROM (SELECT DISTINCT * FROM raw_orders) JOIN people USING (customer_id) LEFT JOIN paid USING (order_id)
    WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
    GROUP BY email
),
scored AS (
    SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
        (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
        (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
    FROM buyers
)
SELECT *, concat(r_score, f_score, m_score) AS segment FROM scored
