-- Per state, how many published addresses show a house number, zip prefix or coordinates.
WITH published AS (
    SELECT upper(regexp_replace(original_state, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS customer_state,
        CASE WHEN contains(home_address, ',')
            THEN regexp_replace(regexp_extract(home_address, ',(.*)', 1), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '',
            'g') END AS address
    FROM customer_pii
)
SELECT customer_state, count(*) AS customer_count,
    count(*) FILTER (regexp_matches(address, '^\d+,')) AS with_house_number,
    count(*) FILTER (regexp_matches(address, ', \d{5}')) AS with_zip,
    count(*) FILTER (address LIKE '%(Lat:%') AS with_coordinates,
    count(*) FILTER (regexp_matches(address, '^\d+,|, \d{5}|\(Lat:')) AS with_any
FROM published GROUP BY customer_state
