"""Test reports against hand-calculated results, covering ties, nulls and boundary values. All data is synthetic."""

import math
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from feira.analytics import delivery, facts, sales
from feira.customers import behaviour, crm
from feira.geo import points, sellers
from feira.plans import marts
from feira.privacy import audits
from feira.quality import consistency, monitoring, reports
from feira.rates import conversion, planning
from tests.sound import (
    make_customer,
    make_order_item,
    order,
    make_payment,
    make_geolocation,
    make_rate,
    make_review,
    make_seller,
)
from tests.support import (
    assert_same_rows,
    email_id,
    collect_dicts,
    count_tuples,
    write_tables,
)

JANUARY = date(2024, 1, 1)
MARCH = date(2024, 3, 1)
FIRST = datetime(2024, 1, 31, 23, 59, 59)
LAST = datetime(2024, 3, 3)
ANA, RUI, LIA = (email_id(f"{name}@x.test") for name in ("ana", "rui", "lia"))


def make_example_order(
    order_id: str, customer_id: str, status: str | None, *timestamps: datetime | None
) -> dict:
    columns = (
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    )
    return order(
        order_id,
        customer_id=customer_id,
        order_status=status,
        **dict(zip(columns, timestamps, strict=True)),
    )


def make_example_item(
    order_id: str,
    item_number: int,
    product_id: str,
    seller_id: str | None,
    price: int | None,
    freight: int,
) -> dict:
    amounts = {"price": price and Decimal(price), "freight_value": Decimal(freight)}
    return make_order_item(
        order_id,
        item_number,
        product_id=product_id,
        seller_id=seller_id,
        shipping_limit_date="2024-02-01",
        **amounts,
    )


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    """Write the sample dataset and return its directory.

    Ana has two orders under two customer IDs, Rui has one and Lia has none.
    One more order has an unknown customer and no purchase timestamp.
    """
    first_order = make_example_order(
        "o1",
        "a1",
        "delivered",
        FIRST,
        datetime(2024, 2, 2, 23, 59, 59),
        datetime(2024, 2, 2),
    )
    first_order |= {"order_delivered_carrier_date": datetime(2024, 2, 1)}
    second_order = make_example_order(
        "o2", "a2", "delivered", LAST, datetime(2024, 3, 7), datetime(2024, 3, 6)
    )
    second_order |= {
        "order_delivered_carrier_date": datetime(2024, 3, 7, 0, 0, 1, 900_000)
    }
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        customer_pii=[
            make_customer(
                "a1",
                email="ana@x.test",
                real_name="Ana",
                phone_number="1",
                home_address="Old St",
            ),
            make_customer(
                "a2",
                email=" ANA@x.test",
                real_name="Ana Sá",
                phone_number=" ",
                home_address="New St",
            ),
            make_customer(
                "r1",
                email="rui@x.test",
                real_name="Rui",
                phone_number=None,
                home_address=None,
            ),
            make_customer(
                "l1",
                email="lia@x.test",
                real_name="Lia",
                phone_number="3",
                home_address="Way, 1",
            ),
        ],
        raw_customers=[
            {"customer_id": "a1", "customer_state": " sp", "customer_city": "SAO PAULO"}
            | {"customer_zip_code_prefix": "2"},
            {"customer_id": "a2", "customer_state": "SP", "customer_city": "Santos"},
        ],
        raw_orders=[
            first_order,
            first_order,
            second_order,
            make_example_order(
                "o3", "r1", "delivered", datetime(2024, 3, 1), None, None
            ),
            make_example_order("o4", "gone", "Delivered", None, None, None),
        ],
        order_items=[
            *[make_example_item("o1", 1, "p1", "s1", 10, 1)] * 2,
            make_example_item("o1", 2, "p2", "s2", 20, 2),
            make_example_item("o2", 1, "p3", None, None, 4),
            make_example_item("o3", 1, "p4", "s1", 10, 0),
            make_example_item("lost", 1, "p9", "s1", -5, 0),
        ],
        order_payments=[
            *[make_payment("o1", payment_value=Decimal(30))] * 2,
            make_payment("o1", payment_value=Decimal(3), payment_installments=4),
            make_payment(
                "o2", payment_value=None, payment_type=None, payment_installments=None
            ),
            make_payment("o3", payment_value=Decimal(11)),
            make_payment("o4", payment_value=Decimal(-1)),
        ],
        order_reviews=[
            make_review(9, "o1", review_score=2),
            make_review(1, "o1", review_score=5),
            make_review(3, "o2", review_score=6),
            make_review(2, "o2", review_score=4),
        ],
        products=[
            {"product_id": product_id, "product_category_name": category}
            for product_id, category in {
                "p1": "velas",
                "p2": "redes",
                "p3": None,
                "p4": "velas",
            }.items()
        ],
        category_translation=[
            {
                "product_category_name": "velas",
                "product_category_name_english": "candles",
            }
        ],
        sellers=[
            make_seller("s1"),
            make_seller("s2", seller_state="rj", seller_zip_code_prefix="1037"),
            make_seller("s3", seller_city=None),
        ],
        geolocation=[
            make_geolocation(5),
            make_geolocation(7, geolocation_lat=0.0),
            make_geolocation(6, geolocation_zip_code_prefix="2", geolocation_lat=-20.5),
        ],
        exchange_rates=[
            make_rate(1, MARCH, 0.25),
            make_rate(2, MARCH, 0.5),
            make_rate(3, date(2024, 3, 2), 0.0),
            make_rate(4, date(2024, 3, 4), 9.0),
        ],
    )


EXPECTED = {
    facts.order_fact: [
        ("o1", "a1", "delivered", FIRST, "SP", 2, 2, 30, 3, 2, 33, 2),
        ("o2", "a2", "delivered", LAST, "SP", 1, 0, 0, 4, 1, 0, 6),
        ("o3", "r1", "delivered", datetime(2024, 3, 1), None, 1, 1, 10, 0, 1, 11, None),
        ("o4", "gone", "Delivered", None, None, 0, 0, 0, 0, 1, -1, None),
    ],
    facts.seller_scorecard: [
        ("s1", 2, 2, 20, 1, 0, 2.0),
        ("s2", 1, 1, 20, 1, 0, 2.0),
        ("s3", 0, 0, 0, 0, 0, None),
    ],
    behaviour.customer_profile: [
        (ANA, 2, 2, FIRST, LAST, 33, 2.0, "redes"),
        (RUI, 1, 1, datetime(2024, 3, 1), datetime(2024, 3, 1), 11, None, "velas"),
        (LIA, 1, 0, None, None, 0, None, None),
    ],
    behaviour.customer_rfm_segments: [
        (ANA, 304, 2, 33, 3, 3, 3, "333"),
        (RUI, 306, 1, 11, 1, 1, 1, "111"),
    ],
    behaviour.cohort_retention: [
        (JANUARY, 0, 1, 1, 1, 1.0),
        (JANUARY, 2, 1, 1, 1, 1.0),
        (MARCH, 0, 1, 1, 1, 1.0),
    ],
    sales.revenue_rollup: [
        ("SP", "SP", 1, 1, 10, 1),
        ("SP", "RJ", 1, 1, 20, 2),
        ("SP", "unknown", 1, 1, 0, 4),
        ("unknown", "SP", 1, 1, 10, 0),
        ("SP", None, 3, 2, 30, 7),
        ("unknown", None, 1, 1, 10, 0),
        (None, "SP", 2, 2, 20, 1),
        (None, "RJ", 1, 1, 20, 2),
        (None, "unknown", 1, 1, 0, 4),
        (None, None, 4, 3, 40, 7),
    ],
    sales.payment_mix: [
        (JANUARY, "boleto", 2, 1, 33, 1.0, 2.5),
        (MARCH, None, 1, 1, 0, 0.0, None),
        (MARCH, "boleto", 1, 1, 11, 1.0, 1.0),
    ],
    sales.top_products_per_category: [
        ("velas", 1, "p1", 1, 10, 20),
        ("velas", 2, "p4", 1, 10, 20),
        ("redes", 1, "p2", 1, 20, 20),
        ("unknown", 1, "p3", 1, 0, 0),
    ],
    sales.category_monthly_revenue_usd: [
        (JANUARY, "candles", 1, 1, 10, 0.0, 1),
        (JANUARY, "redes", 1, 1, 20, 0.0, 1),
        (MARCH, "unknown", 1, 1, 0, 0.0, 0),
        (MARCH, "candles", 1, 1, 10, 5.0, 0),
    ],
    conversion.order_items_usd: [
        ("o1", 1, FIRST.date(), None, None, None, None),
        ("o1", 2, FIRST.date(), None, None, None, None),
        ("o2", 1, LAST.date(), MARCH, 0.5, None, 2.0),
        ("o3", 1, MARCH, MARCH, 0.5, 5.0, 0.0),
        ("lost", 1, None, None, None, None, None),
    ],
    planning.rates_request_plan: [(1, FIRST.date(), LAST.date(), 3, 22)],
    delivery.delivery_performance: [
        ("SP", JANUARY, 1, 2.0, 2.0, 1, 0, 0.0),
        ("SP", MARCH, 1, 4.0, 4.0, 1, 1, 1.0),
    ],
    delivery.review_score_by_delay: [(0, 1, 2.0, 1.0, 1)],
    delivery.freight_by_distance: [
        (250, 1, 10, 1, 6371 * math.radians(3)),
        (None, 4, 25, 6, None),
    ],
    consistency.payment_reconciliation: [
        ("o1", 33, 33, 0, "balanced"),
        ("o2", 4, 0, -4, "underpaid"),
        ("o3", 10, 11, 1, "overpaid"),
        ("o4", None, -1, None, "no_items"),
        ("lost", -5, None, None, "no_payments"),
    ],
    consistency.order_timeline_violations: [
        ("o2", "delivered_before_carrier", 1),
        ("o3", "delivered_without_date", None),
    ],
    consistency.customer_file_reconciliation: [
        ("a2", "place_differs", "santos", "SP", "sao paulo", "SP"),
        ("r1", "missing_in_customers", None, None, "sao paulo", "SP"),
        ("l1", "missing_in_customers", None, None, "sao paulo", "SP"),
    ],
    crm.crm_golden_record: [
        ("ana@x.test", "a2", "Ana Sá", "1", "New St", 2, LAST),
        ("rui@x.test", "r1", "Rui", None, None, 1, datetime(2024, 3, 1)),
        ("lia@x.test", "l1", "Lia", "3", "Way, 1", 1, None),
    ],
    audits.anonymized_group_sizes: [
        ("published", 1, 1, 1, 0.25),
        ("published", 3, 1, 3, 1.0),
        ("city", 4, 1, 4, 1.0),
        ("state", 4, 1, 4, 1.0),
    ],
    points.geo_first_per_zip: [
        ("01037", 5, -23.5, -46.6, 2),
        ("2", 6, -20.5, -46.6, 1),
    ],
    points.city_spelling_variants: [("SP", "sao paulo", 3, 1, "São Paulo", 3, 2)],
    sellers.seller_geo_match: [
        ("s1", "01037", "sao paulo", "SP", "full", 2),
        ("s2", "01037", "sao paulo", "RJ", "zip_only", 2),
        ("s3", "01037", None, "SP", "state_only", 2),
    ],
    monitoring.source_freshness: [
        ("raw_orders", LAST, 304 * 86_400, 0, 0, "warn"),
        ("order_reviews", datetime(2024, 12, 29, 8), 64 * 3600, 0, 0, "warn"),
        ("exchange_rates", datetime(2024, 3, 4), 303 * 86_400, 0, 0, "warn"),
        ("rate_payloads", None, None, 0, 0, "warn"),
    ],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_report_matches_expected_rows(spark, shop, job):
    result_df = job(spark, shop)
    assert_same_rows(
        collect_dicts(result_df),
        [dict(zip(result_df.columns, row, strict=True)) for row in EXPECTED[job]],
    )


def test_declared_constraints_count_duplicates_and_orphans(spark, shop):
    report_df = reports.declared_constraints_check(spark, shop)
    assert report_df.count() == 19
    assert count_tuples(report_df.filter("NOT passed").drop("passed")) == Counter(
        [
            ("raw_orders", "order_id", "primary_key", 2),
            ("order_items", "order_item_sk", "primary_key", 2),
            ("order_payments", "payment_sk", "primary_key", 3),
            ("order_items", "order_id", "foreign_key", 1),
            ("order_items", "product_id", "foreign_key", 1),
            ("raw_orders", "customer_id", "foreign_key", 1),
            ("sellers", "seller_zip_code_prefix", "foreign_key", 1),
            ("sellers", "seller_state", "foreign_key", 1),
        ]
    )


def test_anonymized_mart_hashes_and_masks_pii(spark, tmp_path):
    # Published SHA-256 test vectors for "abc" and the empty string.
    abc_hash = "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad"
    empty_hash = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    rows = [
        make_customer(
            "padded",
            email="\xa0ABC\r\n",
            phone_number="\tabc ",
            home_address=" Rua A, 12,\rRio \nnote",
        ),
        make_customer(
            "blank",
            email=" ",
            phone_number="",
            home_address="Rua A,",
            original_city=" rio\u3000",
        ),
        {"customer_id": "null", "home_address": "no comma"},
    ]
    assert count_tuples(
        marts.dim_customers_anonymized(spark, write_tables(tmp_path, customer_pii=rows))
    ) == Counter(
        [
            ("padded", abc_hash, abc_hash, "*****", "12,\rRio", "São Paulo", "SP"),
            ("blank", empty_hash, empty_hash, "*****", "", "rio", "SP"),
            ("null", None, None, "*****", None, None, None),
        ]
    )


def test_open_order_backlog_daily_counts(spark, tmp_path):
    def may_timestamp(day: int, hour: int = 0) -> datetime:
        return datetime(2024, 5, day, hour)

    orders = [
        *[
            make_example_order(
                "late",
                "c",
                None,
                may_timestamp(1, 23),
                may_timestamp(4),
                may_timestamp(2),
            )
        ]
        * 2,
        make_example_order(
            "same day",
            "c",
            "delivered",
            may_timestamp(1),
            may_timestamp(1, 9),
            may_timestamp(1),
        ),
        make_example_order(
            "never promised", "c", "shipped", may_timestamp(2), None, None
        ),
        make_example_order(
            "canceled", "c", "canceled", may_timestamp(9), None, may_timestamp(1)
        ),
        make_example_order(
            "overdue at once", "c", "shipped", may_timestamp(5), None, may_timestamp(4)
        ),
    ]
    expected_counts = {
        1: (2, 1, 0),
        2: (1, 2, 0),
        3: (0, 2, 1),
        4: (0, 1, 0),
        5: (1, 2, 1),
    }
    backlog_df = delivery.open_order_backlog(
        spark, write_tables(tmp_path, raw_orders=orders)
    )
    assert count_tuples(backlog_df) == Counter(
        (may_timestamp(day).date(), *expected_counts[day]) for day in expected_counts
    )


def test_zip_medians_and_city_repair(spark, tmp_path):
    def make_geo_point(
        line_no: int, zip_prefix: str | None, lat: float, lng: float, city: str | None
    ) -> dict:
        location = {"geolocation_zip_code_prefix": zip_prefix, "geolocation_city": city}
        return make_geolocation(
            line_no, geolocation_lat=lat, geolocation_lng=lng, **location
        )

    geolocation = [
        make_geo_point(1, "1", -34.0, -34.0, "Itú"),
        make_geo_point(2, "1", -34.0, -34.0, "Itú"),
        make_geo_point(3, "1", 6.0, -74.0, "Ita"),
        make_geo_point(4, "1", 6.1, -50.0, None),
        make_geo_point(5, "2", 0.0, 0.0, "Santos"),
        make_geo_point(6, "2", 0.0, 0.0, "Santas"),
        make_geo_point(7, None, -20.0, -50.0, "Campinas"),
    ]
    expected_matches = {
        "ITU ": ("itu", 0),
        "ita": ("itu", 1),
        "santus": ("santas", 1),
        "ntos": ("santos", 2),
    }
    expected_matches["campinas"] = (None, None)
    seller_rows = [make_seller(city, seller_city=city) for city in expected_matches]
    seller_rows.append(make_seller("far", seller_city="itu", seller_state="RJ"))
    data_dir = write_tables(tmp_path, geolocation=geolocation, sellers=seller_rows)

    expected_zips = [
        ("1", 3, 2, -14.0, -54.0, "ita", "SP"),
        ("2", 2, 0, None, None, "santas", "SP"),
    ]
    assert count_tuples(points.zip_dimension(spark, data_dir)) == Counter(expected_zips)
    repaired_rows = sellers.seller_city_repair(spark, data_dir).collect()
    assert {
        row.seller_id: (row.matched_city, row.edit_distance) for row in repaired_rows
    } == expected_matches | {"far": (None, None)}
