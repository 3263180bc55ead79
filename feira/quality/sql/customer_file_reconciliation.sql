-- Customers missing from one customer file, or placed differently by the two.
WITH customers AS (
    SELECT customer_id,
        lower(strip_accents(regexp_replace(customer_city, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))) AS city,
        upper(regexp_replace(customer_state, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS state
    FROM raw_customers
),
contacts AS (
    SELECT customer_id,
        lower(strip_accents(regexp_replace(original_city, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))) AS city,
        upper(regexp_replace(original_state, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS state
    FROM customer_pii
)
SELECT coalesce(c.customer_id, p.customer_id) AS customer_id,
    CASE WHEN p.customer_id IS NULL THEN 'missing_in_pii' WHEN c.customer_id IS NULL THEN 'missing_in_customers'
        ELSE 'place_differs' END AS finding,
    c.city AS customer_city, c.state AS customer_state, p.city AS pii_city, p.state AS pii_state
FROM customers AS c FULL JOIN contacts AS p ON c.customer_id = p.customer_id
WHERE c.customer_id IS NULL OR p.customer_id IS NULL OR c.city IS DISTINCT FROM p.city
    OR c.state IS DISTINCT FROM p.state
