"""A small dataset of edge cases that the schemas allow: nulls, ties, duplicates, hot keys and unusual text.

All data, including contact details, is synthetic.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from math import inf, nan

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
TILDE = "\N{COMBINING TILDE}"

BLANKS = [None, "", f" \t{NBSP}"]
CITIES = [
    *(
        "São Paulo",
        "sao paulo",
        f"SA{TILDE}O PAULO ",
        "sao paolo",
        "sao paulo sp",
        "Rio",
        "rio\r\n",
        "ria",
        "r",
    ),
    *(
        "1º de Maio",
        "1o de maio",
        "łódź",
        "lodz",
        f"{TILDE}",
        "olho d'água",
        'vila "nova", norte',
    ),
    *BLANKS,
]
STATES = ["SP", "SP", " sp", f"RJ{WIDE_SPACE}", "RJ", "XX", "unknown", *BLANKS]
PREFIXES = [
    "01037",
    "01037",
    "01037",
    "1037",
    "20000",
    "7",
    "00007",
    " 1037",
    "abc",
    "",
    None,
]
STATUSES = [
    *["delivered"] * 8,
    "canceled",
    "unavailable",
    "shipped",
    "Delivered",
    " delivered",
    "lost",
    "",
    None,
]
CATEGORIES = [
    "velas",
    "velas",
    "redes",
    "pipas",
    "Velas",
    "unknown",
    "sem_nome",
    "",
    None,
]
TRANSLATIONS = {
    "velas": "candles",
    "redes": "candles",
    "pipas": None,
    "": 'a "b"\r\n',
    "x": "",
}
AMOUNTS = [
    None,
    *map(
        Decimal, ("0.00", "-10.00", "10.00", "10.00", "0.01", "19.99", "9999999999.99")
    ),
]
COUNTS = [
    None,
    0.0,
    1.0,
    2.5,
    -2.5,
    0.49999999999999994,
    3.5,
    40.0,
    nan,
    inf,
    -inf,
    1e19,
    2.0**63,
    -(2.0**62),
]
LATITUDES = [
    None,
    nan,
    inf,
    0.0,
    -34.0,
    6.0,
    -34.000001,
    -23.123456,
    -23.5,
    -22.9,
    -3.1,
    -10.000001,
]
LONGITUDES = [None, nan, 0.0, -74.0, -34.0, -46.654321, -46.6, -43.2, -60.0, -50.000004]
EXPORT_TIMES = [datetime(2018, 11, day, 0, 30) for day in (1, 2, 3, 4, 6, 7)]
TIMES = [
    None,
    # 00:30 did not exist in Sao Paulo on this date (DST gap).
    datetime(2018, 11, 4, 0, 30),
    *(datetime(2024, month, 1) for month in (6, 7, 9, 12)),
    *(datetime(2024, month, 30, 23, 59, 59, 999999) for month in (5, 6, 11, 12)),
    *(datetime(2024, 6, day, 1, 2, 3, 500000) for day in (2, 8, 15)),
    datetime(2024, 12, 31),
    datetime(2025, 1, 1),
    datetime(2025, 1, 1, 0, 0, 1),
]
TIMESTAMP_STRINGS = [
    *(
        "2024-06-01",
        "2024-06-15 01:02:03",
        "2024-07-01 00:00:00",
        "2024-07-01 00:00:01",
        "2024-05-31 23:59:59",
    ),
    *(
        "2024-12-31",
        "2025-01-01",
        "2025-01-02 10:00:00",
        "2018-11-04 00:30:00",
        "2024-02-29",
        "1500-01-01",
    ),
    *(
        "2023-02-29",
        "2024-06-01 24:00:00",
        "2024-06-01T10:00:00",
        "2024-6-1",
        " 2024-06-01",
        "2024-06-01\n",
    ),
    *(
        "2024-06-01 10:00",
        "2024-06-01 10:00:00.5",
        "01/06/2024",
        "0000-00-00 00:00:00",
        "NaN",
        "",
        None,
    ),
]
ADDRESSES = [
    "Rua A, 12, são paulo - SP, 01037 (Lat: -23.50000, Lng: -46.60000)",
    "Rua A 12, são paulo - SP, 01037",
    "Rua B,\r\n7, rio - RJ, 20000",
    "Rua C, rio\rRJ, 200 (lat: 1)\nsegunda linha, 20000",
    f"{NBSP}Rua D, {WIDE_SPACE}",
    "sem virgula",
    ",",
    *BLANKS,
]
COMMENTS = [
    "ótimo",
    "não gostei\nnada\r\n",
    'disse "oi", \\ 😀',
    "NaN",
    " NaN",
    "nan",
    "\0",
    *BLANKS,
]
BAD_BODIES = [
    *(
        None,
        "",
        "not json",
        "[]",
        "null",
        "42",
        '{"rates":{"2024-12-24":{"USD":0.2}',
        '{"rates":{}} tail',
    ),
    *(
        "{}",
        '{"rates":null}',
        '{"rates":{ }}',
        '{"Rates":{"2024-12-24":{"USD":0.2}}}',
        '{"rates":[]}',
        '{"rates":"x"}',
    ),
    *(
        '{"rates":{"2024-12-24":0.2}}',
        '{"rates":{"2024-12-24":null}}',
        '{"rates":{"2024-02-30":{"USD":0.2}}}',
    ),
    *(
        '{"rates":{"24/12/2024":{"USD":0.2}}}',
        '{"rates":{"2024-12-24":{}}}',
        '{"rates":{"2024-12-24":{"usd":0.2}}}',
    ),
    *(
        '{"rates":{"2024-12-24":{"USD":"0.2"}}}',
        '{"rates":{"2024-12-24":{"USD":true}}}',
    ),
    '{"rates":{"2024-12-24":{"USD":0.9},"2024-12-25":{"USD":null}}}',
]
RATE_DAYS = [
    *(
        date(2023, 5, 31),
        date(2023, 6, 1),
        date(2024, 3, 31),
        date(2024, 4, 1),
        date(2024, 6, 1),
        date(2024, 6, 7),
    ),
    *(date(2024, 12, day) for day in (2, 23, 24, 27, 31)),
    date(2025, 1, 1),
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    pick = rng.choice

    def skewed_key(prefix: str, size: int, nullable: bool = False) -> str | None:
        """Return a random key. About a third are the same hot key, and some are missing from the referenced table."""
        if nullable and rng.random() < 0.05:
            return pick([None, ""])
        return f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(size + 5)}"

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = [
            *rows,
            *rng.sample(rows, len(rows) // 10),
            *[rows[1]] * (len(rows) // 5),
        ]
        return rng.sample(rows, len(rows))

    def add_line_numbers(rows: list[dict]) -> list[dict]:
        line_numbers = rng.sample(range(-5, 10**6), len(rows))
        return [
            row | {"line_no": line_no}
            for row, line_no in zip(rows, line_numbers, strict=True)
        ]

    def random_email() -> str | None:
        plain = f"pessoa{rng.randrange(90)}@correio.example"
        unusual = f"é{rng.randrange(30)}+.*@x.test"
        address = pick(["sem@loja.example", plain, unusual])
        return pick(
            [
                address,
                address,
                address.upper(),
                f"{NBSP}{address}\r\n",
                *[address] * 3,
                pick(BLANKS),
            ]
        )

    def random_phone() -> str | None:
        number = f"(00) 9{rng.randrange(2000):04d}"
        email_or_number = "pessoa1@correio.example" if rng.random() < 0.1 else number
        return pick([number, number, f" {number}\t", email_or_number, pick(BLANKS)])

    def random_response_body(target: str) -> str:
        days = rng.sample(RATE_DAYS, 3)
        rates = {
            str(day): {"note": "x", target: pick([0.25, 1, 2e-7, rng.random()])}
            for day in days
        }
        return json.dumps(
            {"rates": rates, "extra": [1, {"a": None}]}, indent=pick([None, 1])
        )

    contacts = [
        {
            "customer_id": f"c{i}",
            "real_name": pick(["Ana Sá", " ANA SÁ\n", 'Bia "B", Lima', *BLANKS]),
            "email": random_email(),
            "phone_number": random_phone(),
            "home_address": pick(ADDRESSES),
            "original_city": pick(CITIES),
            "original_state": pick(STATES),
        }
        for i in range(400)
    ]
    orders = [
        {
            "order_id": f"o{i}",
            "customer_id": skewed_key("c", 400, nullable=True),
            "order_status": pick(STATUSES),
            "order_purchase_timestamp": pick(TIMES),
            "order_approved_at": pick(TIMES),
            "order_delivered_carrier_date": pick(TIMES),
            "order_delivered_customer_date": pick(TIMES),
            "order_estimated_delivery_date": pick(TIMES),
        }
        for i in range(500)
    ]
    orders[0] |= {
        "customer_id": "c0",
        "order_status": "delivered",
        "order_purchase_timestamp": datetime(2024, 6, 1),
    }

    def random_comment() -> str | None:
        contact = pick([contacts[0], pick(contacts)])
        return pick(
            [
                *COMMENTS,
                f"escreva a {contact['email']}!".upper(),
                f"ligue {contact['phone_number']}.",
            ]
        )

    payloads = []
    for i in range(150):
        source, target = pick(
            [("BRL", "USD")] * 4 + [("USD", "BRL"), ("brl", "USD"), ("BRL", "U.S D")]
        )
        start = pick(RATE_DAYS)
        payloads.append(
            {
                "payload_id": i,
                "fetched_at": pick(TIMES[-4:]),
                "source_currency": source,
                "target_currency": target,
                "start_date": start,
                "end_date": start + timedelta(pick([7, 90])),
                "http_status": pick([*[200] * 8, 404, 503, None]),
                "body": random_response_body(target),
            }
        )
    for row, bad_body in zip(payloads, BAD_BODIES, strict=False):
        row |= {
            "source_currency": "BRL",
            "target_currency": "USD",
            "http_status": 200,
            "body": bad_body,
        }

    return {
        "customer_pii": contacts,
        "raw_customers": [
            {
                "customer_id": f"c{i}",
                "customer_zip_code_prefix": pick(PREFIXES),
                "customer_city": pick(CITIES),
                "customer_state": pick(STATES),
                "customer_street": pick(["Rua A, 12", 'Rua "B"\r\n', *BLANKS]),
            }
            for i in (0, *range(10, 403))
        ],
        "raw_orders": add_duplicates(orders),
        "order_items": add_duplicates(
            [
                {
                    "order_id": skewed_key("o", 500),
                    "order_item_id": i,
                    "product_id": skewed_key("p", 200, nullable=True),
                    "seller_id": skewed_key("s", 120, nullable=True),
                    "shipping_limit_date": pick(TIMESTAMP_STRINGS),
                    "price": pick(AMOUNTS),
                    "freight_value": pick(AMOUNTS),
                }
                for i in range(3000)
            ]
        ),
        "order_payments": add_duplicates(
            [
                {
                    "order_id": skewed_key("o", 500),
                    "payment_sequential": pick([1, 1, 1, 2, None]),
                    "payment_type": pick(
                        [
                            "boleto",
                            "boleto",
                            "voucher",
                            "credit_card",
                            "Boleto ",
                            "pix",
                            "",
                            None,
                        ]
                    ),
                    "payment_installments": pick([0, 1, 1, 12, None]),
                    "payment_value": pick(AMOUNTS),
                }
                for _ in range(700)
            ]
        ),
        "order_reviews": add_line_numbers(
            add_duplicates(
                [
                    {
                        "review_id": skewed_key("r", 300),
                        "order_id": skewed_key("o", 500),
                        "review_score": pick([1, 1, 2, 3, 4, 5, 5, 0, 10, None]),
                        "review_comment_title": random_comment(),
                        "review_comment_message": random_comment(),
                        "review_creation_date": pick(TIMESTAMP_STRINGS),
                        "review_answer_timestamp": pick(TIMESTAMP_STRINGS),
                    }
                    for _ in range(700)
                ]
            )
        ),
        "products": [
            {"product_id": f"p{i}", "product_category_name": pick(CATEGORIES)}
            | {
                f"product_{name}": pick(COUNTS)
                for name in ("name_lenght", "description_lenght", "photos_qty")
            }
            | {
                f"product_{name}": pick(COUNTS)
                for name in ("weight_g", "length_cm", "height_cm", "width_cm")
            }
            for i in range(200)
        ],
        "sellers": [
            {
                "seller_id": f"s{i}",
                "seller_zip_code_prefix": pick(PREFIXES),
                "seller_city": pick(CITIES),
                "seller_state": pick(STATES),
            }
            for i in range(120)
        ],
        "geolocation": add_line_numbers(
            add_duplicates(
                [
                    {
                        "geolocation_zip_code_prefix": pick(PREFIXES),
                        "geolocation_lat": pick(
                            [*LATITUDES, *[round(rng.uniform(-30, 0), 7) + 1e-9] * 20]
                        ),
                        "geolocation_lng": pick(
                            [
                                *LONGITUDES,
                                *[round(rng.uniform(-70, -40), 7) + 1e-9] * 20,
                            ]
                        ),
                        "geolocation_city": pick(CITIES),
                        "geolocation_state": pick(STATES),
                    }
                    for _ in range(150)
                ]
            )
        ),
        "category_translation": [
            {"product_category_name": name, "product_category_name_english": english}
            for name, english in TRANSLATIONS.items()
        ],
        "exchange_rates": add_line_numbers(
            [
                {
                    "rate_date": pick([*RATE_DAYS, date(2020, 1, 1), None]),
                    "source_currency": pick(["BRL"] * 6 + ["brl", "EUR", "", None]),
                    "target_currency": pick(["USD"] * 6 + ["USD\n", None]),
                    "exchange_rate": pick(
                        [None, nan, inf, 0.0, -1.0, 1e-12, *[rng.random()] * 6]
                    ),
                }
                for _ in range(70)
            ]
        ),
        "rate_payloads": payloads,
        "erasure_requests": [
            {"request_id": i, "email": random_email(), "requested_at": pick(TIMES)}
            for i in range(60)
        ],
        "order_exports": add_line_numbers(
            [
                {
                    "exported_at": pick(EXPORT_TIMES),
                    "order_id": skewed_key("o", 40),
                    "order_status": pick(STATUSES),
                }
                for _ in range(600)
            ]
        ),
    }
