-- Every order line with its surrogate key, typed deadline and exact amounts.
SELECT md5(order_id || '-' || order_item_id) AS order_item_sk, order_id, order_item_id, product_id, seller_id,
    CASE WHEN regexp_full_match(shipping_limit_date, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?')
        AND shipping_limit_date >= '0001' THEN TRY_CAST(shipping_limit_date AS TIMESTAMP) END AS shipping_limit_date,
    price::DECIMAL(38, 9) AS price, freight_value::DECIMAL(38, 9) AS freight_value
FROM order_items
