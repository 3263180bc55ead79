-- Reviews that contain their own customer's e-mail or phone.
WITH reviews AS (
    SELECT line_no, review_id, order_id, coalesce(review_comment_title, '') AS title,
        coalesce(review_comment_message, '') AS message,
        coalesce(lower(regexp_replace(email, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')), '') AS email,
        coalesce(regexp_replace(phone_number, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS phone
    FROM order_reviews JOIN (SELECT DISTINCT * FROM raw_orders) USING (order_id) JOIN customer_pii USING (customer_id)
)
SELECT line_no, review_id, order_id,
    email <> '' AND (contains(lower(title), email) OR contains(lower(message), email)) AS shows_email,
    phone <> '' AND (contains(title, phone) OR contains(message, phone)) AS shows_phone
FROM reviews WHERE shows_email OR shows_phone
