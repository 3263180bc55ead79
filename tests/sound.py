"""A minimal dataset that passes every data quality check. All values, including contact details, are synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal

PURCHASE_TIME = datetime(2024, 12, 20, 10)


def make_customer(customer_id: str, **overrides) -> dict:
    return {
        "customer_id": customer_id,
        "real_name": " Ana Sá\t",
        "email": f"{customer_id.upper()}@Correio.example ",
        "phone_number": "(00) 90000-0001",
        "home_address": "Rua A, 12, são paulo - SP, 01037",
        "original_city": "São Paulo",
        "original_state": "SP",
    } | overrides


def order(order_id: str, **overrides) -> dict:
    return {
        "order_id": order_id,
        "customer_id": "c1",
        "order_status": "shipped",
        "order_purchase_timestamp": PURCHASE_TIME,
        "order_estimated_delivery_date": datetime(2024, 12, 30),
    } | overrides


def make_order_item(order_id: str, item_number: int = 1, **overrides) -> dict:
    return {
        "order_id": order_id,
        "order_item_id": item_number,
        "product_id": "p1",
        "seller_id": "s1",
        "shipping_limit_date": "2024-12-23",
        "price": Decimal("19.99"),
        "freight_value": Decimal("0.00"),
    } | overrides


def make_payment(order_id: str, **overrides) -> dict:
    return {
        "order_id": order_id,
        "payment_sequential": 1,
        "payment_type": "boleto",
        "payment_installments": 1,
        "payment_value": Decimal("39.98"),
    } | overrides


def make_review(line_no: int, order_id: str = "o1", **overrides) -> dict:
    return {
        "line_no": line_no,
        "review_id": f"r{line_no}",
        "order_id": order_id,
        "review_score": 5,
        "review_comment_title": "NaN",
        "review_comment_message": 'bom,\r\n"muito" bom',
        "review_creation_date": "2024-12-28",
        "review_answer_timestamp": "2024-12-29 08:00:00",
    } | overrides


def make_geolocation(line_no: int, **overrides) -> dict:
    return {
        "line_no": line_no,
        "geolocation_zip_code_prefix": "01037",
        "geolocation_lat": -23.5,
        "geolocation_lng": -46.6,
        "geolocation_city": "São Paulo",
        "geolocation_state": "sp",
    } | overrides


def make_seller(seller_id: str, **overrides) -> dict:
    location = {
        "seller_zip_code_prefix": "01037",
        "seller_city": "SÃO PAULO ",
        "seller_state": "SP",
    }
    return {"seller_id": seller_id} | location | overrides


def make_rate(line_no: int, day: date | None, rate: float | None, **overrides) -> dict:
    currency_pair = {"source_currency": "BRL", "target_currency": "USD"}
    return (
        {"line_no": line_no, "rate_date": day, "exchange_rate": rate}
        | currency_pair
        | overrides
    )


def make_payload(
    payload_id: int, rates: dict[date, float], target: str = "USD", **overrides
) -> dict:
    return {
        "payload_id": payload_id,
        "fetched_at": datetime(2024, 12, 31, 6),
        "source_currency": "BRL",
        "target_currency": target,
        "start_date": date(2024, 12, 24),
        "end_date": date(2024, 12, 31),
        "http_status": 200,
        "body": json.dumps(
            {"rates": {str(day): {target: rate} for day, rate in rates.items()}}
        ),
    } | overrides


def make_valid_tables() -> dict[str, list[dict]]:
    return {
        "customer_pii": [make_customer("c1"), make_customer("c2", home_address=None)],
        "raw_customers": [
            {
                "customer_id": "c1",
                "customer_zip_code_prefix": "01037",
                "customer_street": "Rua A",
            }
        ],
        "raw_orders": [order("o1"), order("o2", customer_id="c2")],
        "order_items": [
            make_order_item("o1", 1),
            make_order_item("o1", 2),
            make_order_item("o2"),
        ],
        "order_payments": [make_payment("o1"), make_payment("o2")],
        "order_reviews": [
            make_review(1),
            make_review(2, "o2", review_comment_message=""),
        ],
        "products": [{"product_id": "p1", "product_photos_qty": 2.5}],
        "sellers": [make_seller("s1")],
        "geolocation": [make_geolocation(1), make_geolocation(2)],
        "category_translation": [
            {
                "product_category_name": "velas",
                "product_category_name_english": "candles",
            }
        ],
        "exchange_rates": [
            make_rate(1, date(2024, 12, 20), 0.16),
            make_rate(2, date(2024, 12, 27), 0.17),
        ],
        "rate_payloads": [
            make_payload(1, {date(2024, 12, 27): 0.18, date(2024, 12, 30): 0.19})
        ],
    }
