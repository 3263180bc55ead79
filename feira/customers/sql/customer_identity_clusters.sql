-- Customers connected through shared e-mails and phones that at most 100 of them hold.
WITH RECURSIVE identifiers(customer_id, kind, value) AS (
    SELECT customer_id, 'email', lower(regexp_replace(email, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
    FROM customer_pii
    UNION ALL SELECT customer_id, 'phone', regexp_replace(phone_number, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
    FROM customer_pii
),
linking AS (SELECT * FROM identifiers WHERE value <> '' QUALIFY count(*) OVER (PARTITION BY kind, value) <= 100),
links AS (SELECT DISTINCT a.customer_id AS here, b.customer_id AS there
    FROM linking AS a JOIN linking AS b USING (kind, value)),
reached(origin, customer_id) AS (
    SELECT customer_id, customer_id FROM customer_pii
    UNION SELECT origin, there FROM reached JOIN links ON here = customer_id WHERE there > origin
),
clusters AS (SELECT customer_id, min(origin) AS cluster_id FROM reached GROUP BY customer_id)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM clusters
