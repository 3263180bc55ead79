-- The latest review scores by days of delay.
WITH reviews AS (SELECT * FROM order_reviews
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_no DESC) = 1)
SELECT (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INTEGER AS days_late,
    count(*) AS order_count,
    avg(review_score) AS mean_score, avg((review_score <= 2)::INTEGER) AS low_share,
    count(*) FILTER (review_comment_message <> 'NaN'
        AND regexp_replace(review_comment_message, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') <> '')
            AS commented_count
FROM (SELECT DISTINCT * FROM raw_orders) JOIN reviews USING (order_id)
WHERE review_score BETWEEN 1 AND 5 GROUP BY days_late
