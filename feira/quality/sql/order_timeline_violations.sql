-- Orders whose times run backwards or contradict their status.
WITH steps AS (
    SELECT DISTINCT order_id, order_status, epoch_us(order_purchase_timestamp) AS purchased,
        epoch_us(order_approved_at) AS approved,
        epoch_us(order_delivered_carrier_date) AS carried, epoch_us(order_delivered_customer_date) AS delivered
    FROM raw_orders
),
broken(order_id, rule_name, gap_seconds) AS (
    SELECT order_id, 'approved_before_purchase', (purchased - approved) // 1000000 FROM steps WHERE approved < purchased
    UNION ALL SELECT order_id, 'carrier_before_approval', (approved - carried) // 1000000 FROM steps
    WHERE carried < approved
    UNION ALL SELECT order_id, 'delivered_before_carrier', (carried - delivered) // 1000000 FROM steps
    WHERE delivered < carried
    UNION ALL SELECT order_id, 'delivered_before_purchase', (purchased - delivered) // 1000000 FROM steps
    WHERE delivered < purchased
    UNION ALL SELECT order_id, 'delivered_without_date', NULL FROM steps
    WHERE order_status = 'delivered' AND delivered IS NULL
    UNION ALL SELECT order_id, 'date_without_delivery', NULL FROM steps
    WHERE order_status <> 'delivered' AND delivered IS NOT NULL
)
SELECT * FROM broken
