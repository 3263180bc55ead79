-- Volume, revenue, missed deadlines and review score of every seller.
WITH lines AS (
    SELECT seller_id, order_id, price, order_delivered_carrier_date AS handed_over,
        CASE WHEN regexp_full_match(shipping_limit_date, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?')
            AND shipping_limit_date >= '0001' THEN TRY_CAST(shipping_limit_date AS TIMESTAMP) END AS deadline
    FROM (SELECT DISTINCT * FROM order_items) JOIN (SELECT DISTINCT * FROM raw_orders) USING (order_id)
),
reviews AS (SELECT * FROM order_reviews QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_no DESC) = 1),
scores AS (
    SELECT seller_id, avg(review_score) AS score FROM (SELECT DISTINCT seller_id, order_id FROM lines)
        JOIN reviews USING (order_id)
    WHERE review_score BETWEEN 1 AND 5 GROUP BY seller_id
)
SELECT seller_id, count(order_id) AS item_count, count(DISTINCT order_id) AS order_count,
    coalesce(sum(price), 0)::DECIMAL(38, 2) AS revenue,
    count(*) FILTER (handed_over IS NOT NULL AND deadline IS NOT NULL) AS timed_items,
    count(*) FILTER (handed_over > deadline) AS late_items, any_value(score) AS mean_review_score
FROM sellers LEFT JOIN lines USING (seller_id) LEFT JOIN scores USING (seller_id)
GROUP BY seller_id
