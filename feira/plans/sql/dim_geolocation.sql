-- Every sampled point with city and state standardised.
SELECT geolocation_zip_code_prefix, geolocation_lat AS latitude, geolocation_lng AS longitude,
    lower(strip_accents(regexp_replace(geolocation_city, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))) AS city,
    upper(regexp_replace(geolocation_state, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS state
FROM geolocation
