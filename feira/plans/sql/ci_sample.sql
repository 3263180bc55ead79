-- The size of each table and of its part in a sixteenth of the orders.
WITH drawn_orders AS (SELECT * FROM raw_orders WHERE md5(order_id) LIKE '0%'),
drawn_items AS (SELECT * FROM order_items WHERE md5(order_id) LIKE '0%'),
flags(table_name, drawn) AS (
    SELECT 'raw_orders', md5(order_id) LIKE '0%' FROM raw_orders
    UNION ALL SELECT 'order_items', md5(order_id) LIKE '0%' FROM order_items
    UNION ALL SELECT 'order_payments', md5(order_id) LIKE '0%' FROM order_payments
    UNION ALL SELECT 'order_reviews', md5(order_id) LIKE '0%' FROM order_reviews
    UNION ALL SELECT 'customer_pii', customer_id IN (SELECT customer_id FROM drawn_orders) FROM customer_pii
    UNION ALL SELECT 'products', product_id IN (SELECT product_id FROM drawn_items) FROM products
    UNION ALL SELECT 'sellers', seller_id IN (SELECT seller_id FROM drawn_items) FROM sellers
)
SELECT table_name, count(flags.table_name) AS source_rows, count(*) FILTER (drawn) AS sample_rows
FROM unnest(['raw_orders', 'order_items', 'order_payments', 'order_reviews', 'customer_pii', 'products', 'sellers'])
    AS names(table_name)
LEFT JOIN flags USING (table_name)
GROUP BY table_name
