"""Schema contracts: the column names and types that consumers of a model can rely on.

They are declared explicitly rather than inferred from the models, so that schema drift in a source or a model
surfaces as a contract violation.
"""

AMOUNT_TYPE = "decimal(38,9)"

ORDER_TIMESTAMP_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

CUSTOMER_CONTACTS = {
    "customer_id": "string",
    "real_name": "string",
    "email": "string",
    "phone_number": "string",
    "home_address": "string",
    "original_city": "string",
    "original_state": "string",
}

CUSTOMERS_ANONYMIZED = {
    "customer_id": "string",
    "email_id": "string",
    "phone_id": "string",
    "customer_name": "string",
    "city_state_zip": "string",
    "original_city": "string",
    "original_state": "string",
}

GEOLOCATION = {
    "geolocation_zip_code_prefix": "string",
    "latitude": "double",
    "longitude": "double",
    "city": "string",
    "state": "string",
}

ORDERS = {
    "order_id": "string",
    "customer_id": "string",
    "order_status": "string",
    **dict.fromkeys(ORDER_TIMESTAMP_COLUMNS, "timestamp"),
}

ORDER_ITEMS = {
    "order_item_sk": "string",
    "order_id": "string",
    "order_item_id": "bigint",
    "product_id": "string",
    "seller_id": "string",
    "shipping_limit_date": "timestamp",
    "price": AMOUNT_TYPE,
    "freight_value": AMOUNT_TYPE,
}

ORDER_PAYMENTS = {
    "payment_sk": "string",
    "order_id": "string",
    "payment_sequential": "bigint",
    "payment_type": "string",
    "payment_installments": "bigint",
    "payment_value": AMOUNT_TYPE,
}

ORDER_REVIEWS = {
    "review_id": "string",
    "order_id": "string",
    "review_score": "bigint",
    "review_comment_title": "string",
    "review_comment_message": "string",
    "review_creation_date": "timestamp",
    "review_answer_timestamp": "timestamp",
}

SELLERS = {
    "seller_id": "string",
    "seller_zip_code_prefix": "string",
    "seller_city": "string",
    "seller_state": "string",
}
