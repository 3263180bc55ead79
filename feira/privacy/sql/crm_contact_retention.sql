-- The marketing mart without the contact data of people who placed no order in the 365 days before 2025.
WITH customers AS (
    SELECT customer_id, regexp_replace(COLUMNS(* EXCLUDE customer_id), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
    FROM customer_pii
), dated AS (
    SELECT * REPLACE (lower(email) AS email),
        (SELECT max(order_purchase_timestamp)::DATE FROM raw_orders
            WHERE raw_orders.customer_id = customers.customer_id) AS own_day
    FROM customers
), judged AS (
    SELECT *,
        CASE WHEN email NOT IN ('', 'sem.email@loja.example') THEN max(own_day) OVER person
            ELSE own_day END AS last_active,
        last_active IS NULL OR last_active < DATE '2025-01-01' - 365 AS erased
    FROM dated WINDOW person AS (PARTITION BY email)
)
SELECT customer_id, CASE WHEN NOT erased THEN COLUMNS(['real_name', 'email', 'phone_number', 'home_address']) END,
    original_city, original_state, last_active, erased
FROM judged
