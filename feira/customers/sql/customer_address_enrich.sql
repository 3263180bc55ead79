-- Each customer's address line with the coordinates of the first point of their zip prefix.
WITH points AS (SELECT * FROM geolocation
    QUALIFY row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY line_no) = 1)
SELECT customer_id,
    coalesce(customer_street, 'nan') || ', ' || coalesce(customer_city, 'nan') || ' - ' || coalesce(customer_state,
        'nan')
        || ', ' || coalesce(customer_zip_code_prefix, 'nan')
        || CASE WHEN isfinite(geolocation_lat) AND isfinite(geolocation_lng)
            THEN printf(' (Lat: %.5f, Lng: %.5f)', geolocation_lat, geolocation_lng) ELSE '' END AS home_address,
    customer_city AS original_city, customer_state AS original_state
FROM raw_customers LEFT JOIN points ON customer_zip_code_prefix IS NOT DISTINCT FROM geolocation_zip_code_prefix
