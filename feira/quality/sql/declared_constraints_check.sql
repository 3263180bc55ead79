-- The rows that break each primary-key, not-null and foreign-key constraint.
WITH items AS (SELECT *, (order_id, order_item_id) AS order_item_sk FROM order_items),
payments AS (SELECT *, (order_id, payment_sequential) AS payment_sk FROM order_payments),
shops AS (
    SELECT lower(strip_accents(regexp_replace(seller_city, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')))
        AS seller_city,
        upper(regexp_replace(seller_state, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS seller_state
    FROM sellers
),
places AS (
    SELECT lower(strip_accents(regexp_replace(geolocation_city, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))) AS city,
        upper(regexp_replace(geolocation_state, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS state
    FROM geolocation
),
checks(table_name, column_name, constraint_type, failing_rows) AS (
    SELECT 'customer_pii', 'customer_id', 'not_null', count(*) - count(customer_id) FROM customer_pii
    UNION ALL SELECT 'customer_pii', 'customer_id', 'primary_key', count(*)
        FROM (SELECT 1 FROM customer_pii QUALIFY customer_id IS NULL OR count(*) OVER (PARTITION BY customer_id) > 1)
    UNION ALL SELECT 'order_items', 'order_item_sk', 'not_null', count(*) - count(order_item_sk) FROM items
    UNION ALL SELECT 'order_items', 'order_item_sk', 'primary_key', count(*)
        FROM (SELECT 1 FROM items QUALIFY order_item_sk IS NULL OR count(*) OVER (PARTITION BY order_item_sk) > 1)
    UNION ALL SELECT 'order_payments', 'payment_sk', 'not_null', count(*) - count(payment_sk) FROM payments
    UNION ALL SELECT 'order_payments', 'payment_sk', 'primary_key', count(*)
        FROM (SELECT 1 FROM payments QUALIFY payment_sk IS NULL OR count(*) OVER (PARTITION BY payment_sk) > 1)
    UNION ALL SELECT 'raw_orders', 'order_id', 'not_null', count(*) - count(order_id) FROM raw_orders
    UNION ALL SELECT 'raw_orders', 'order_id', 'primary_key', count(*)
        FROM (SELECT 1 FROM raw_orders QUALIFY order_id IS NULL OR count(*) OVER (PARTITION BY order_id) > 1)
    UNION ALL SELECT 'sellers', 'seller_id', 'not_null', count(*) - count(seller_id) FROM sellers
    UNION ALL SELECT 'sellers', 'seller_id', 'primary_key', count(*)
        FROM (SELECT 1 FROM sellers QUALIFY seller_id IS NULL OR count(*) OVER (PARTITION BY seller_id) > 1)
    UNION ALL SELECT 'order_items', 'order_id', 'foreign_key', count(order_id) FROM order_items AS child
        WHERE NOT EXISTS (SELECT 1 FROM raw_orders AS parent WHERE parent.order_id = child.order_id)
    UNION ALL SELECT 'order_payments', 'order_id', 'foreign_key', count(order_id) FROM order_payments AS child
        WHERE NOT EXISTS (SELECT 1 FROM raw_orders AS parent WHERE parent.order_id = child.order_id)
    UNION ALL SELECT 'order_reviews', 'order_id', 'foreign_key', count(order_id) FROM order_reviews AS child
        WHERE NOT EXISTS (SELECT 1 FROM raw_orders AS parent WHERE parent.order_id = child.order_id)
    UNION ALL SELECT 'order_items', 'product_id', 'foreign_key', count(product_id) FROM order_items AS child
        WHERE NOT EXISTS (SELECT 1 FROM products AS parent WHERE parent.product_id = child.product_id)
    UNION ALL SELECT 'order_items', 'seller_id', 'foreign_key', count(seller_id) FROM order_items AS child
        WHERE NOT EXISTS (SELECT 1 FROM sellers AS parent WHERE parent.seller_id = child.seller_id)
    UNION ALL SELECT 'raw_orders', 'customer_id', 'foreign_key', count(customer_id) FROM raw_orders AS child
        WHERE NOT EXISTS (SELECT 1 FROM customer_pii AS parent WHERE parent.customer_id = child.customer_id)
    UNION ALL SELECT 'sellers', 'seller_zip_code_prefix', 'foreign_key', count(seller_zip_code_prefix)
    FROM sellers AS child
        WHERE NOT EXISTS (SELECT 1 FROM geolocation AS parent
            WHERE parent.geolocation_zip_code_prefix = child.seller_zip_code_prefix)
    UNION ALL SELECT 'sellers', 'seller_city', 'foreign_key', count(seller_city) FROM shops AS child
        WHERE NOT EXISTS (SELECT 1 FROM places AS parent WHERE parent.city = child.seller_city)
    UNION ALL SELECT 'sellers', 'seller_state', 'foreign_key', count(seller_state) FROM shops AS child
        WHERE NOT EXISTS (SELECT 1 FROM places AS parent WHERE parent.state = child.seller_state)
)
SELECT *, failing_rows = 0 AS passed FROM checks
