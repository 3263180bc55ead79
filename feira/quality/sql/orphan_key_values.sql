-- Keys that rows point to but no parent row holds.
WITH orphans(child_table, child_column, missing_value, parent_table) AS (
    SELECT 'order_items', 'order_id', order_id, 'raw_orders'
        FROM order_items ANTI JOIN raw_orders USING (order_id)
    UNION ALL SELECT 'order_payments', 'order_id', order_id, 'raw_orders'
        FROM order_payments ANTI JOIN raw_orders USING (order_id)
    UNION ALL SELECT 'order_reviews', 'order_id', order_id, 'raw_orders'
        FROM order_reviews ANTI JOIN raw_orders USING (order_id)
    UNION ALL SELECT 'order_items', 'product_id', product_id, 'products'
        FROM order_items ANTI JOIN products USING (product_id)
    UNION ALL SELECT 'order_items', 'seller_id', seller_id, 'sellers'
        FROM order_items ANTI JOIN sellers USING (seller_id)
    UNION ALL SELECT 'raw_orders', 'customer_id', customer_id, 'customer_pii'
        FROM raw_orders ANTI JOIN customer_pii USING (customer_id)
    UNION ALL SELECT 'products', 'product_category_name', product_category_name, 'category_translation'
        FROM products ANTI JOIN category_translation USING (product_category_name)
)
SELECT *, count(*) AS row_count FROM orphans WHERE missing_value IS NOT NULL GROUP BY ALL
