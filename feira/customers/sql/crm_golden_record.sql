-- One contact record per e-mail, each field from the most recent customer id that has it.
WITH customers AS (
    SELECT customer_id,
        lower(regexp_replace(email, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS email,
        regexp_replace(real_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS real_name,
        regexp_replace(phone_number, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS phone_number,
        regexp_replace(home_address, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS home_address,
        (SELECT max(order_purchase_timestamp) FROM raw_orders
            WHERE raw_orders.customer_id = customer_pii.customer_id) AS purchased
    FROM customer_pii
),
ranked AS (SELECT *, row_number() OVER (ORDER BY purchased DESC NULLS LAST, customer_id DESC) AS place FROM customers)
SELECT email, arg_min(customer_id, place) AS latest_customer_id,
    arg_min(real_name, place) FILTER (real_name <> '') AS real_name,
    arg_min(phone_number, place) FILTER (phone_number <> '') AS phone_number,
    arg_min(home_address, place) FILTER (home_address <> '') AS home_address,
    count(*) AS customer_count, max(purchased) AS last_purchase_at
FROM ranked WHERE email <> '' GROUP BY email
