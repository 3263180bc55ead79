-- How many customers lie in groups of each size, at three levels of place.
WITH published AS (
    SELECT CASE WHEN contains(home_address, ',')
        THEN regexp_replace(regexp_extract(home_address, ',(.*)', 1), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '',
        'g') END AS address,
        regexp_replace(original_city, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS city,
        regexp_replace(original_state, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS state
    FROM customer_pii
),
sizes(place_level, group_size) AS (
    SELECT 'published', count(*) FROM published GROUP BY address, city, state
    UNION ALL SELECT 'city', count(*) FROM published GROUP BY city, state
    UNION ALL SELECT 'state', count(*) FROM published GROUP BY state
)
SELECT place_level, group_size, count(*) AS group_count, group_size * count(*) AS customer_count,
    sum(group_size * count(*)) OVER (PARTITION BY place_level ORDER BY group_size) / (SELECT count(*)
        FROM published) AS cumulative_share
FROM sizes GROUP BY place_level, group_size
