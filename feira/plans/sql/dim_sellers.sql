-- Every seller with city and state standardised.
SELECT seller_id, seller_zip_code_prefix,
    lower(strip_accents(regexp_replace(seller_city, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))) AS seller_city,
    upper(regexp_replace(seller_state, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS seller_state
FROM sellers
