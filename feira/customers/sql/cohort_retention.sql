-- How many of each month's new buyers order so many months later.
WITH people AS (
    SELECT * FROM (SELECT customer_id,
        lower(regexp_replace(email, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS email FROM customer_pii)
    WHERE email <> ''
),
purchases AS (
    SELECT email, order_purchase_timestamp AS purchased,
        date_trunc('month', min(order_purchase_timestamp) OVER (PARTITION BY email))::DATE AS cohort_month
    FROM (SELECT DISTINCT * FROM raw_orders) JOIN people USING (customer_id) WHERE order_purchase_timestamp IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT email) AS cohort_size FROM purchases GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, purchased)::INTEGER AS months_later,
    count(DISTINCT email) AS active_people,
    count(*) AS order_count, cohort_size, count(DISTINCT email) / cohort_size AS retention
FROM purchases JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_later, cohort_size
