"""Explicit schemas for the raw tables.

Schema inference is avoided because it parses zip prefixes such as ``01037`` as numbers. Timestamps are
timezone-naive UTC. ``line_no`` is a row's position in its source file and is added at load time.
"""

LINE_NO = "line_no"

SCHEMAS = {
    "customer_pii": {
        "customer_id": "string",
        "real_name": "string",
        "email": "string",
        "phone_number": "string",
        "home_address": "string",
        "original_city": "string",
        "original_state": "string",
    },
    "raw_customers": {
        "customer_id": "string",
        "customer_zip_code_prefix": "string",
        "customer_city": "string",
        "customer_state": "string",
        "customer_street": "string",
    },
    "raw_orders": {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": "timestamp_ntz",
        "order_approved_at": "timestamp_ntz",
        "order_delivered_carrier_date": "timestamp_ntz",
        "order_delivered_customer_date": "timestamp_ntz",
        "order_estimated_delivery_date": "timestamp_ntz",
    },
    "order_items": {
        "order_id": "string",
        "order_item_id": "bigint",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "string",
        "price": "decimal(12,2)",
        "freight_value": "decimal(12,2)",
    },
    "order_payments": {
        "order_id": "string",
        "payment_sequential": "bigint",
        "payment_type": "string",
        "payment_installments": "bigint",
        "payment_value": "decimal(12,2)",
    },
    "order_reviews": {
        LINE_NO: "bigint",
        "review_id": "string",
        "order_id": "string",
        "review_score": "bigint",
        "review_comment_title": "string",
        "review_comment_message": "string",
        "review_creation_date": "string",
        "review_answer_timestamp": "string",
    },
    "products": {
        "product_id": "string",
        "product_category_name": "string",
        "product_name_lenght": "double",
        "product_description_lenght": "double",
        "product_photos_qty": "double",
        "product_weight_g": "double",
        "product_length_cm": "double",
        "product_height_cm": "double",
        "product_width_cm": "double",
    },
    "sellers": {
        "seller_id": "string",
        "seller_zip_code_prefix": "string",
        "seller_city": "string",
        "seller_state": "string",
    },
    "geolocation": {
        LINE_NO: "bigint",
        "geolocation_zip_code_prefix": "string",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
        "geolocation_city": "string",
        "geolocation_state": "string",
    },
    "category_translation": {
        "product_category_name": "string",
        "product_category_name_english": "string",
    },
    "exchange_rates": {
        LINE_NO: "bigint",
        "rate_date": "date",
        "source_currency": "string",
        "target_currency": "string",
        "exchange_rate": "double",
    },
    "rate_payloads": {
        "payload_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "source_currency": "string",
        "target_currency": "string",
        "start_date": "date",
        "end_date": "date",
        "http_status": "int",
        "body": "string",
    },
    "erasure_requests": {
        "request_id": "bigint",
        "email": "string",
        "requested_at": "timestamp_ntz",
    },
}

SCHEMAS["order_exports"] = {
    LINE_NO: "bigint",
    "exported_at": "timestamp_ntz",
    **SCHEMAS["raw_orders"],
}


def get_file_columns(table: str) -> dict[str, str]:
    """Return the names and types of the columns in a table's source file."""
    return {name: dtype for name, dtype in SCHEMAS[table].items() if name != LINE_NO}
