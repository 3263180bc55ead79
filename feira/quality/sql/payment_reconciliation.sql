-- What each order was charged against what was paid.
WITH charges AS (
    SELECT order_id,
        coalesce(sum(price), 0)::DECIMAL(38, 2) + coalesce(sum(freight_value), 0)::DECIMAL(38, 2) AS charged
    FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id
),
payments AS (SELECT order_id, coalesce(sum(payment_value), 0)::DECIMAL(38, 2) AS paid
    FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id)
SELECT order_id, charged, paid, paid - charged AS difference,
    CASE WHEN charged IS NULL THEN 'no_items' WHEN paid IS NULL THEN 'no_payments' WHEN paid = charged THEN 'balanced'
        WHEN paid > charged THEN 'overpaid' ELSE 'underpaid' END AS verdict
FROM charges FULL JOIN payments USING (order_id)
