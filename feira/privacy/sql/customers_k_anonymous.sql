-- Each customer's place at the finest level under which at least ten people are published.
WITH residents AS (
    SELECT customer_id,
        nullif(nullif(lower(regexp_replace(email, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')), ''),
            'sem.email@loja.example') AS person,
        nullif(upper(regexp_replace(customer_state, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')), '') AS state,
        nullif(lower(strip_accents(regexp_replace(customer_city, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))),
            '') AS city,
        CASE WHEN regexp_full_match(customer_zip_code_prefix, '\d{1,4}') THEN lpad(customer_zip_code_prefix, 5, '0')
            ELSE nullif(customer_zip_code_prefix, '') END AS zip_prefix
    FROM raw_customers LEFT JOIN customer_pii USING (customer_id)
), by_zip AS (
    SELECT *, count(DISTINCT person) FILTER (state || city || zip_prefix IS NOT NULL) OVER (PARTITION BY state, city,
        zip_prefix) AS in_zip
    FROM residents
), by_city AS (
    SELECT *, count(DISTINCT person) FILTER (in_zip < 10 AND state || city IS NOT NULL) OVER (PARTITION BY state,
        city) AS in_city
    FROM by_zip
), by_state AS (
    SELECT *, count(DISTINCT person) FILTER (in_zip < 10 AND in_city < 10 AND state IS NOT NULL)
        OVER (PARTITION BY state) AS in_state
    FROM by_city
)
SELECT customer_id,
    CASE WHEN in_zip >= 10 THEN 'zip' WHEN in_city >= 10 THEN 'city' WHEN in_state >= 10 THEN 'state'
        ELSE 'none' END AS place_level,
    CASE WHEN place_level <> 'none' THEN state END AS state,
    CASE WHEN place_level IN ('zip', 'city') THEN city END AS city,
    CASE WHEN place_level = 'zip' THEN zip_prefix END AS zip_prefix,
    CASE place_level WHEN 'zip' THEN in_zip WHEN 'city' THEN in_city WHEN 'state' THEN in_state END AS people
FROM by_state
