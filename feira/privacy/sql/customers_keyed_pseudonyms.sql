-- Keyed pseudonyms (HMAC-SHA-256 under the example secret) and the city.
WITH key_block AS (SELECT unhex(rpad(hex('example-secret'), 128, '0'))::BIT AS bits),
pads AS (
    SELECT xor(bits, unhex(repeat('36', 64))::BIT)::BLOB AS inner_pad,
        xor(bits, unhex(repeat('5c', 64))::BIT)::BLOB AS outer_pad
    FROM key_block
),
clear AS (
    SELECT customer_id,
        nullif(lower(regexp_replace(email, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')), '') AS email,
        nullif(regexp_replace(phone_number, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS phone,
        nullif(regexp_replace(original_city, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS city,
        nullif(upper(regexp_replace(original_state, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')), '') AS state
    FROM customer_pii
)
SELECT customer_id,
    sha256(outer_pad || unhex(sha256(inner_pad || encode(email)))) AS email_id,
    sha256(outer_pad || unhex(sha256(inner_pad || encode(phone)))) AS phone_id,
    '*****' AS customer_name, city || ' - ' || state AS city_state
FROM clear, pads
