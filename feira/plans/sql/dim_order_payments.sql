-- Every payment with its surrogate key and exact amount.
SELECT md5(order_id || '-' || coalesce(payment_sequential::VARCHAR, '_dbt_utils_surrogate_key_null_')) AS payment_sk,
    order_id, payment_sequential, payment_type, payment_installments, payment_value::DECIMAL(38, 9) AS payment_value
FROM order_payments
