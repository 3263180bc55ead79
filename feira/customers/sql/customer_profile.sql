-- Orders, spending, satisfaction and favourite category of each pseudonymous person.
WITH people AS (
    SELECT * FROM (SELECT customer_id,
        lower(regexp_replace(email, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS email FROM customer_pii)
    WHERE email <> ''
),
paid AS (SELECT order_id, sum(payment_value) AS amount FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id),
reviews AS (SELECT * FROM order_reviews QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_no DESC) = 1),
purchases AS (SELECT * FROM people LEFT JOIN (SELECT DISTINCT * FROM raw_orders) USING (customer_id)),
favourites AS (
    SELECT email, product_category_name AS category
    FROM purchases JOIN (SELECT DISTINCT * FROM order_items) USING (order_id) JOIN products USING (product_id)
    WHERE product_category_name IS NOT NULL
    GROUP BY email, category QUALIFY row_number() OVER (PARTITION BY email ORDER BY count(*) DESC, category) = 1
)
SELECT sha256(email) AS email_id, count(DISTINCT customer_id) AS customer_count, count(order_id) AS order_count,
    min(order_purchase_timestamp) AS first_purchase_at, max(order_purchase_timestamp) AS last_purchase_at,
    coalesce(sum(amount), 0)::DECIMAL(38, 2) AS total_paid,
    avg(review_score) FILTER (review_score BETWEEN 1 AND 5) AS mean_review_score, any_value(category) AS top_category
FROM purchases LEFT JOIN paid USING (order_id) LEFT JOIN reviews USING (order_id) LEFT JOIN favourites USING (email)
GROUP BY email
