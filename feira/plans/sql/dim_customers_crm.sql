-- Contact data cleaned, in clear text.
SELECT customer_id,
    regexp_replace(real_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS real_name,
    lower(regexp_replace(email, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS email,
    regexp_replace(phone_number, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS phone_number,
    regexp_replace(home_address, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS home_address,
    regexp_replace(original_city, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS original_city,
    regexp_replace(original_state, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS original_state
FROM customer_pii
