-- Values outside their column's list, and whether cleaning would cure them.
WITH listed(table_name, column_name, bad_value, accepted) AS (
    SELECT 'raw_orders', 'order_status', order_status,
        ['approved', 'canceled', 'created', 'delivered', 'invoiced', 'processing', 'shipped', 'unavailable']
        FROM raw_orders
    UNION ALL SELECT 'sellers', 'seller_state', seller_state,
        ['AC', 'AL', 'AM', 'AP', 'BA', 'CE', 'DF', 'ES', 'GO', 'MA', 'MG', 'MS', 'MT', 'PA',
        'PB', 'PE', 'PI', 'PR', 'RJ', 'RN', 'RO', 'RR', 'RS', 'SC', 'SE', 'SP', 'TO'] FROM sellers
    UNION ALL SELECT 'order_payments', 'payment_type', payment_type,
        ['boleto', 'credit_card', 'debit_card', 'not_defined', 'voucher'] FROM order_payments
    UNION ALL SELECT 'order_reviews', 'review_score', review_score::VARCHAR, ['1', '2', '3', '4', '5']
    FROM order_reviews
    UNION ALL SELECT 'exchange_rates', 'source_currency', source_currency, ['BRL'] FROM exchange_rates
    UNION ALL SELECT 'exchange_rates', 'target_currency', target_currency, ['USD'] FROM exchange_rates
)
SELECT table_name, column_name, bad_value, count(*) AS row_count,
    bool_or(list_contains([lower(choice) FOR choice IN accepted],
        lower(regexp_replace(bad_value, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')))) AS curable
FROM listed WHERE NOT list_contains(accepted, bad_value)
GROUP BY ALL
