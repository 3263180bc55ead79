-- The raw spellings behind each standardised city.
WITH points AS (
    SELECT geolocation_zip_code_prefix AS zip_prefix, geolocation_city AS spelling,
        lower(strip_accents(regexp_replace(geolocation_city, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))) AS city,
        upper(regexp_replace(geolocation_state, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS state
    FROM geolocation
),
counted AS (SELECT *, count(*) OVER (PARTITION BY state, spelling) AS spelling_rows FROM points WHERE city <> '')
SELECT state, city, count(*) AS row_count, count(DISTINCT spelling) AS spelling_count,
    first(spelling ORDER BY spelling_rows DESC, spelling) AS top_spelling, max(spelling_rows) AS top_spelling_rows,
    count(DISTINCT zip_prefix) AS zip_count
FROM counted GROUP BY state, city
