-- Delivered revenue by customer state and seller state, with all totals.
WITH lines AS (
    SELECT order_id, price, freight_value,
        coalesce(nullif(upper(regexp_replace(customer_state, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')), ''),
            'unknown') AS customer_state,
        coalesce(nullif(upper(regexp_replace(seller_state, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')), ''),
            'unknown') AS seller_state
    FROM (SELECT DISTINCT * FROM order_items) JOIN (SELECT DISTINCT * FROM raw_orders) USING (order_id)
    LEFT JOIN raw_customers USING (customer_id) LEFT JOIN sellers USING (seller_id)
    WHERE order_status = 'delivered'
)
SELECT customer_state, seller_state, count(*) AS item_count, count(DISTINCT order_id) AS order_count,
    coalesce(sum(price), 0)::DECIMAL(38, 2) AS price_total,
    coalesce(sum(freight_value), 0)::DECIMAL(38, 2) AS freight_total
FROM lines GROUP BY CUBE (customer_state, seller_state)
