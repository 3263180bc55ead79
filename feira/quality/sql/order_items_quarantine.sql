-- Each order line with its copies and the reasons to set it aside.
WITH lines AS (SELECT *, count(*) AS copies FROM order_items GROUP BY ALL),
judged AS (
    SELECT order_id, order_item_id, copies, nullif(concat_ws(',',
        CASE WHEN order_id NOT IN (SELECT order_id FROM raw_orders) THEN 'bad_order' END,
        CASE WHEN product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products) THEN 'bad_product' END,
        CASE WHEN seller_id IS NULL OR seller_id NOT IN (SELECT seller_id FROM sellers) THEN 'bad_seller' END,
        CASE WHEN CASE WHEN regexp_full_match(shipping_limit_date, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?')
            AND shipping_limit_date >= '0001' THEN TRY_CAST(shipping_limit_date AS TIMESTAMP) END IS NULL
            THEN 'bad_deadline' END,
        CASE WHEN price IS NULL THEN 'no_price' END,
        CASE WHEN freight_value IS NULL THEN 'no_freight' END), '') AS reasons
    FROM lines
)
SELECT *, reasons IS NULL AS accepted FROM judged
