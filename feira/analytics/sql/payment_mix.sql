-- Amounts, shares and instalments per purchase month and payment type.
WITH payments AS (
    SELECT *, date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month
    FROM (SELECT DISTINCT * FROM order_payments) JOIN (SELECT DISTINCT * FROM raw_orders) USING (order_id)
    WHERE order_purchase_timestamp IS NOT NULL
)
SELECT purchase_month, payment_type, count(*) AS payment_count, count(DISTINCT order_id) AS order_count,
    coalesce(sum(payment_value), 0)::DECIMAL(38, 2) AS paid_total,
    paid_total::DOUBLE / nullif(sum(sum(payment_value)) OVER (PARTITION BY purchase_month), 0)::DOUBLE AS paid_share,
    avg(payment_installments) AS mean_installments
FROM payments GROUP BY purchase_month, payment_type
