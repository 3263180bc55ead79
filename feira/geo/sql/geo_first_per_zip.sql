-- The first point of each zip prefix in file order.
SELECT geolocation_zip_code_prefix, line_no AS first_line_no, geolocation_lat AS latitude, geolocation_lng AS longitude,
    count(*) OVER (PARTITION BY geolocation_zip_code_prefix) AS point_count
FROM geolocation QUALIFY row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY line_no) = 1
