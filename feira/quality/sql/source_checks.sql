-- The failures of every declared check on the raw tables.
WITH checks(table_name, column_name, check_name, failures) AS (
    SELECT 'customer_pii', 'customer_id', 'not_null', count(*) - count(customer_id) FROM customer_pii
    UNION ALL SELECT 'customer_pii', 'customer_id', 'unique', count(customer_id)
    FROM (SELECT customer_id FROM customer_pii GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'geolocation', 'geolocation_zip_code_prefix', 'not_null',
        count(*) - count(geolocation_zip_code_prefix) FROM geolocation
    UNION ALL SELECT 'geolocation', 'geolocation_lat', 'not_null', count(*) - count(geolocation_lat) FROM geolocation
    UNION ALL SELECT 'geolocation', 'geolocation_lng', 'not_null', count(*) - count(geolocation_lng) FROM geolocation
    UNION ALL SELECT 'order_items', 'order_id', 'not_null', count(*) - count(order_id) FROM order_items
    UNION ALL SELECT 'order_items', 'order_item_id', 'not_null', count(*) - count(order_item_id) FROM order_items
    UNION ALL SELECT 'order_items', 'product_id', 'not_null', count(*) - count(product_id) FROM order_items
    UNION ALL SELECT 'order_items', 'seller_id', 'not_null', count(*) - count(seller_id) FROM order_items
    UNION ALL SELECT 'order_items', 'shipping_limit_date', 'not_null', count(*) - count(shipping_limit_date)
    FROM order_items
    UNION ALL SELECT 'order_items', 'seller_id', 'relationships', count(seller_id) FROM order_items AS child
        WHERE NOT EXISTS (SELECT 1 FROM sellers AS parent WHERE parent.seller_id = child.seller_id)
    UNION ALL SELECT 'order_payments', 'order_id', 'not_null', count(*) - count(order_id) FROM order_payments
    UNION ALL SELECT 'order_payments', 'payment_sequential', 'not_null', count(*) - count(payment_sequential)
    FROM order_payments
    UNION ALL SELECT 'order_payments', 'payment_type', 'not_null', count(*) - count(payment_type) FROM order_payments
    UNION ALL SELECT 'order_payments', 'payment_installments', 'not_null', count(*) - count(payment_installments)
    FROM order_payments
    UNION ALL SELECT 'order_payments', 'payment_value', 'not_null', count(*) - count(payment_value) FROM order_payments
    UNION ALL SELECT 'order_payments', 'order_id', 'relationships', count(order_id) FROM order_payments AS child
        WHERE NOT EXISTS (SELECT 1 FROM raw_orders AS parent WHERE parent.order_id = child.order_id)
    UNION ALL SELECT 'order_reviews', 'review_id', 'not_null', count(*) - count(review_id) FROM order_reviews
    UNION ALL SELECT 'order_reviews', 'order_id', 'not_null', count(*) - count(order_id) FROM order_reviews
    UNION ALL SELECT 'order_reviews', 'review_score', 'not_null', count(*) - count(review_score) FROM order_reviews
    UNION ALL SELECT 'order_reviews', 'review_creation_date', 'not_null', count(*) - count(review_creation_date)
    FROM order_reviews
    UNION ALL SELECT 'order_reviews', 'review_answer_timestamp', 'not_null', count(*) - count(review_answer_timestamp)
    FROM order_reviews
    UNION ALL SELECT 'order_reviews', 'order_id', 'relationships', count(order_id) FROM order_reviews AS child
        WHERE NOT EXISTS (SELECT 1 FROM raw_orders AS parent WHERE parent.order_id = child.order_id)
    UNION ALL SELECT 'raw_orders', 'order_id', 'not_null', count(*) - count(order_id) FROM raw_orders
    UNION ALL SELECT 'raw_orders', 'customer_id', 'not_null', count(*) - count(customer_id) FROM raw_orders
    UNION ALL SELECT 'raw_orders', 'order_status', 'not_null', count(*) - count(order_status) FROM raw_orders
    UNION ALL SELECT 'raw_orders', 'order_purchase_timestamp', 'not_null', count(*) - count(order_purchase_timestamp)
    FROM raw_orders
    UNION ALL SELECT 'raw_orders', 'order_estimated_delivery_date', 'not_null',
        count(*) - count(order_estimated_delivery_date) FROM raw_orders
    UNION ALL SELECT 'raw_orders', 'order_id', 'unique', count(order_id)
    FROM (SELECT order_id FROM raw_orders GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'raw_orders', 'order_status', 'accepted_values', count(DISTINCT order_status) FROM raw_orders
        WHERE order_status NOT IN ('approved', 'canceled', 'created', 'delivered', 'invoiced', 'processing', 'shipped',
            'unavailable')
    UNION ALL SELECT 'products', 'product_id', 'not_null', count(*) - count(product_id) FROM products
    UNION ALL SELECT 'products', 'product_id', 'unique', count(product_id)
    FROM (SELECT product_id FROM products GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'sellers', 'seller_id', 'not_null', count(*) - count(seller_id) FROM sellers
    UNION ALL SELECT 'sellers', 'seller_zip_code_prefix', 'not_null', count(*) - count(seller_zip_code_prefix)
    FROM sellers
    UNION ALL SELECT 'sellers', 'seller_state', 'not_null', count(*) - count(seller_state) FROM sellers
    UNION ALL SELECT 'sellers', 'seller_id', 'unique', count(seller_id)
    FROM (SELECT seller_id FROM sellers GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'sellers', 'seller_state', 'accepted_values', count(DISTINCT seller_state) FROM sellers
        WHERE seller_state NOT IN ('AC', 'AL', 'AM', 'AP', 'BA', 'CE', 'DF', 'ES', 'GO', 'MA', 'MG', 'MS', 'MT', 'PA',
        'PB', 'PE', 'PI', 'PR', 'RJ', 'RN', 'RO', 'RR', 'RS', 'SC', 'SE', 'SP', 'TO')
    UNION ALL SELECT 'category_translation', 'product_category_name', 'not_null',
        count(*) - count(product_category_name) FROM category_translation
    UNION ALL SELECT 'category_translation', 'product_category_name_english', 'not_null',
        count(*) - count(product_category_name_english) FROM category_translation
    UNION ALL SELECT 'category_translation', 'product_category_name', 'unique', count(product_category_name)
    FROM (SELECT product_category_name FROM category_translation GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'exchange_rates', 'rate_date', 'not_null', count(*) - count(rate_date) FROM exchange_rates
    UNION ALL SELECT 'exchange_rates', 'exchange_rate', 'not_null', count(*) - count(exchange_rate) FROM exchange_rates
    UNION ALL SELECT 'exchange_rates', 'rate_date', 'unique', count(rate_date)
    FROM (SELECT rate_date FROM exchange_rates GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'exchange_rates', 'source_currency', 'accepted_values', count(DISTINCT source_currency)
    FROM exchange_rates
        WHERE source_currency NOT IN ('BRL')
    UNION ALL SELECT 'exchange_rates', 'target_currency', 'accepted_values', count(DISTINCT target_currency)
    FROM exchange_rates
        WHERE target_currency NOT IN ('USD')
)
SELECT *, failures = 0 AS passed FROM checks
