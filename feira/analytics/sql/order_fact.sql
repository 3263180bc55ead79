-- One row per order with its lines, payments, latest review and customer state.
WITH baskets AS (
    SELECT order_id, count(*) AS items, count(DISTINCT seller_id) AS sellers, sum(price) AS price,
        sum(freight_value) AS freight
    FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id
),
paid AS (SELECT order_id, count(*) AS payments, sum(payment_value) AS amount
    FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id),
reviews AS (SELECT * FROM order_reviews QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_no DESC) = 1)
SELECT order_id, customer_id, order_status, order_purchase_timestamp AS purchased_at,
    upper(regexp_replace(customer_state, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS customer_state,
    coalesce(items, 0) AS item_count, coalesce(sellers, 0) AS seller_count, coalesce(price, 0) AS price_total,
    coalesce(freight, 0) AS freight_total, coalesce(payments, 0) AS payment_count, coalesce(amount, 0) AS paid_total,
    review_score
FROM (SELECT DISTINCT * FROM raw_orders) LEFT JOIN raw_customers USING (customer_id)
LEFT JOIN baskets USING (order_id) LEFT JOIN paid USING (order_id) LEFT JOIN reviews USING (order_id)
