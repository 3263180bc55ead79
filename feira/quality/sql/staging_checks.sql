-- The failures of every declared check on the staging views.
WITH items AS (SELECT *, (order_id, order_item_id) AS order_item_sk FROM order_items),
payments AS (SELECT *, (order_id, payment_sequential) AS payment_sk FROM order_payments),
checks(table_name, column_name, check_name, failures) AS (
    SELECT 'customer_pii', 'customer_id', 'not_null', count(*) - count(customer_id) FROM customer_pii
    UNION ALL SELECT 'customer_pii', 'customer_id', 'unique', count(customer_id)
    FROM (SELECT customer_id FROM customer_pii GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'order_items', 'order_item_sk', 'not_null', count(*) - count(order_item_sk) FROM items
    UNION ALL SELECT 'order_items', 'order_item_sk', 'unique', count(order_item_sk)
    FROM (SELECT order_item_sk FROM items GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'order_payments', 'payment_sk', 'not_null', count(*) - count(payment_sk) FROM payments
    UNION ALL SELECT 'order_payments', 'payment_sk', 'unique', count(payment_sk)
    FROM (SELECT payment_sk FROM payments GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'raw_orders', 'order_id', 'not_null', count(*) - count(order_id) FROM raw_orders
    UNION ALL SELECT 'raw_orders', 'order_id', 'unique', count(order_id)
    FROM (SELECT order_id FROM raw_orders GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'sellers', 'seller_id', 'not_null', count(*) - count(seller_id) FROM sellers
    UNION ALL SELECT 'sellers', 'seller_id', 'unique', count(seller_id)
    FROM (SELECT seller_id FROM sellers GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'products', 'product_id', 'not_null', count(*) - count(product_id) FROM products
    UNION ALL SELECT 'products', 'product_id', 'unique', count(product_id)
    FROM (SELECT product_id FROM products GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'category_translation', 'product_category_name', 'not_null',
        count(*) - count(product_category_name) FROM category_translation
    UNION ALL SELECT 'category_translation', 'product_category_name', 'unique', count(product_category_name)
    FROM (SELECT product_category_name FROM category_translation GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'order_items', 'price', 'not_null', count(*) - count(price) FROM order_items
    UNION ALL SELECT 'order_items', 'freight_value', 'not_null', count(*) - count(freight_value) FROM order_items
    UNION ALL SELECT 'order_payments', 'payment_value', 'not_null', count(*) - count(payment_value) FROM order_payments
    UNION ALL SELECT 'order_reviews', 'review_score', 'not_null', count(*) - count(review_score) FROM order_reviews
    UNION ALL SELECT 'sellers', 'seller_zip_code_prefix', 'not_null', count(*) - count(seller_zip_code_prefix)
    FROM sellers
    UNION ALL SELECT 'geolocation', 'geolocation_zip_code_prefix', 'not_null',
        count(*) - count(geolocation_zip_code_prefix) FROM geolocation
    UNION ALL SELECT 'exchange_rates', 'date', 'not_null', count(*) - count(rate_date) FROM exchange_rates
    UNION ALL SELECT 'order_payments', 'payment_type', 'accepted_values', count(DISTINCT payment_type)
    FROM order_payments
        WHERE payment_type NOT IN ('boleto', 'credit_card', 'debit_card', 'not_defined', 'voucher')
    UNION ALL SELECT 'order_reviews', 'review_score', 'accepted_values', count(DISTINCT review_score) FROM order_reviews
        WHERE review_score NOT IN (1, 2, 3, 4, 5)
    UNION ALL SELECT 'raw_orders', 'order_status', 'accepted_values', count(DISTINCT order_status) FROM raw_orders
        WHERE order_status NOT IN ('approved', 'canceled', 'created', 'delivered', 'invoiced', 'processing', 'shipped',
            'unavailable')
)
SELECT *, failures = 0 AS passed FROM checks
