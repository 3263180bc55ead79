-- Lines, prices and freight in bands of 250 km from seller to customer.
WITH first_points AS (SELECT * FROM geolocation
    QUALIFY row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY line_no) = 1),
points AS (
    SELECT geolocation_zip_code_prefix AS prefix, radians(geolocation_lat) AS lat, radians(geolocation_lng) AS lng
    FROM first_points WHERE geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -74 AND -34
),
lines AS (
    SELECT price, freight_value,
        2 * 6371 * asin(sqrt(sin((a.lat - b.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((a.lng - b.lng) / 2) ^ 2))
            AS km
    FROM (SELECT DISTINCT * FROM order_items) LEFT JOIN (SELECT DISTINCT * FROM raw_orders) USING (order_id)
    LEFT JOIN raw_customers USING (customer_id) LEFT JOIN sellers USING (seller_id)
    LEFT JOIN points AS a ON a.prefix = seller_zip_code_prefix
        LEFT JOIN points AS b ON b.prefix = customer_zip_code_prefix
)
SELECT floor(km / 250)::BIGINT * 250 AS band_km, count(*) AS item_count,
    coalesce(sum(price), 0)::DECIMAL(38, 2) AS price_total,
    coalesce(sum(freight_value), 0)::DECIMAL(38, 2) AS freight_total, avg(km) AS mean_km
FROM lines GROUP BY band_km
