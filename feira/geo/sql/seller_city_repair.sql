-- The nearest known city of each seller's state, at most two edits away.
WITH shops AS (
    SELECT seller_id,
        lower(strip_accents(regexp_replace(seller_city, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))) AS city,
        upper(regexp_replace(seller_state, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS state
    FROM sellers
),
points AS (
    SELECT geolocation_zip_code_prefix AS zip_prefix,
        lower(strip_accents(regexp_replace(geolocation_city, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))) AS city,
        upper(regexp_replace(geolocation_state, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS state
    FROM geolocation
),
known AS (
    SELECT DISTINCT city, state FROM points WHERE zip_prefix IS NOT NULL AND city <> '' AND state <> ''
    GROUP BY zip_prefix, city, state QUALIFY count(*) = max(count(*)) OVER (PARTITION BY zip_prefix)
),
-- levenshtein counts bytes, so each character outside ASCII is first swapped for a control character.
alphabet AS (
    SELECT coalesce(string_agg(letter, '' ORDER BY letter), '') AS wide,
        array_to_string([chr(code::INTEGER) FOR code IN range(14, 14 + count(*))], '') AS narrow
    FROM (SELECT DISTINCT unnest(regexp_extract_all(city, '[^\x00-\x7f]')) AS letter
        FROM (SELECT city FROM shops UNION SELECT city FROM known))
),
distances AS (
    SELECT seller_id, known.city AS matched_city,
        levenshtein(translate(shops.city, wide, coalesce(narrow, '')),
            translate(known.city, wide, coalesce(narrow, '')))::INTEGER AS edit_distance
    FROM shops JOIN known USING (state), alphabet WHERE shops.city <> ''
),
nearest AS (
    SELECT * FROM distances WHERE edit_distance <= 2
    QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY edit_distance, matched_city) = 1
)
SELECT * FROM shops LEFT JOIN nearest USING (seller_id)
