-- The median plausible point and the commonest city and state of each zip prefix.
WITH points AS (
    SELECT geolocation_zip_code_prefix AS zip_prefix, geolocation_lat, geolocation_lng,
        geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -74 AND -34 AS inside,
        lower(strip_accents(regexp_replace(geolocation_city, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))) AS city,
        upper(regexp_replace(geolocation_state, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS state
    FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM geolocation) WHERE geolocation_zip_code_prefix IS NOT NULL
),
centres AS (
    SELECT zip_prefix, count(*) AS point_count, count(*) FILTER (inside) AS inside_count,
        median(geolocation_lat) FILTER (inside) AS latitude, median(geolocation_lng) FILTER (inside) AS longitude
    FROM points GROUP BY zip_prefix
),
places AS (
    SELECT zip_prefix, city, state FROM points WHERE city <> '' AND state <> ''
    GROUP BY zip_prefix, city, state
    QUALIFY row_number() OVER (PARTITION BY zip_prefix ORDER BY count(*) DESC, city, state) = 1
)
SELECT * FROM centres LEFT JOIN places USING (zip_prefix)
