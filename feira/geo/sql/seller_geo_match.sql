-- How far each seller's address agrees with the points of its zip prefix.
WITH shops AS (
    SELECT seller_id,
        CASE WHEN regexp_full_match(seller_zip_code_prefix, '[0-9]{1,4}') THEN lpad(seller_zip_code_prefix, 5, '0')
            ELSE seller_zip_code_prefix END AS zip_prefix,
        lower(strip_accents(regexp_replace(seller_city, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))) AS city,
        upper(regexp_replace(seller_state, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS state
    FROM sellers
),
points AS (
    SELECT CASE WHEN regexp_full_match(geolocation_zip_code_prefix, '[0-9]{1,4}')
        THEN lpad(geolocation_zip_code_prefix, 5, '0') ELSE geolocation_zip_code_prefix END AS zip_prefix,
        lower(strip_accents(regexp_replace(geolocation_city, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))) AS city,
        upper(regexp_replace(geolocation_state, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS state
    FROM geolocation
)
SELECT shops.*,
    CASE WHEN count(points.zip_prefix) = 0 THEN 'zip_unknown'
        WHEN bool_or(points.city = shops.city AND points.state = shops.state) THEN 'full'
        WHEN bool_or(points.state = shops.state) THEN 'state_only' ELSE 'zip_only' END AS match_level,
    count(points.zip_prefix) AS point_count
FROM shops LEFT JOIN points ON points.zip_prefix = shops.zip_prefix
GROUP BY shops.seller_id, shops.zip_prefix, shops.city, shops.state
