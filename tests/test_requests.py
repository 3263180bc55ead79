"""Tests for data subject access and erasure requests. All contact data is synthetic."""

import json
from collections import Counter
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feira.defaults import PLACEHOLDER_EMAILS
from feira.plans.build import build_without_checks
from feira.plans.commands import erase_requested
from feira.privacy.access import customer_data_export
from feira.privacy.erasure import ERASED_TABLES, ErasureError
from feira.sources.tables import read_table
from feira.storage.warehouse import Layer, Table, Warehouse
from tests.sound import (
    PURCHASE_TIME,
    make_customer,
    make_order_item,
    order,
    make_payment,
    make_review,
)
from tests.support import count_tuples, write_tables


@pytest.fixture
def requested(tmp_path) -> str:
    """Write source tables where Ana files two erasure requests at purchase time, then orders under a new customer ID."""
    customer_emails = {
        "ana": "ana@x.test",
        "ana later": " ANA@x.test",
        "rui": "rui@x.test",
        "nobody": PLACEHOLDER_EMAILS[0],
    }
    request_emails = {
        7: "ana@x.test",
        3: "Ana@X.test\t",
        4: PLACEHOLDER_EMAILS[0],
        5: None,
        6: "stranger@x.test",
    }
    return write_tables(
        tmp_path,
        customer_pii=[
            make_customer(customer_id, email=email, real_name=f"name of {customer_id}.")
            for customer_id, email in customer_emails.items()
        ],
        raw_customers=[
            {"customer_id": "ana", "customer_street": "", "customer_city": "Rio"}
        ],
        raw_orders=[
            *[order("o1", customer_id="ana")] * 2,
            order(
                "o2",
                customer_id="ana later",
                order_purchase_timestamp=PURCHASE_TIME + timedelta(seconds=1),
            ),
            order("o3", customer_id="rui"),
        ],
        order_items=[
            make_order_item("o1"),
            make_order_item("o1"),
            make_order_item("o2"),
            make_order_item("o3"),
        ],
        order_payments=[make_payment("o3")],
        order_reviews=[
            make_review(1, "o1", review_comment_message="words of ana."),
            make_review(2, "o1"),
            make_review(3, "o3"),
        ],
        erasure_requests=[
            {"request_id": n, "email": request_emails[n], "requested_at": PURCHASE_TIME}
            for n in request_emails
        ],
    )


@pytest.fixture
def filled(spark, warehouse, requested) -> Warehouse:
    build_without_checks(warehouse, requested)
    warehouse.publish(
        Layer.RAW, "raw_customers", read_table(spark, requested, "raw_customers")
    )
    return warehouse


def test_export_contains_all_data_subject_records_without_duplicates(
    spark, warehouse, requested
):
    (export_row,) = customer_data_export(spark, requested, warehouse).collect()
    assert export_row[:-1] == ("ana@x.test", 2, 1, 2, 2, 0, 2)
    document = json.loads(export_row.document, parse_float=Decimal)
    assert (
        document["order_items"] == [make_order_item("o1"), make_order_item("o2")]
        and document["order_payments"] == []
    )
    assert (
        make_review(2, "o1") in document["order_reviews"]
        and document["raw_customers"][0]["customer_state"] is None
    )
    assert count_tuples(
        warehouse.table(Layer.AUDIT, "unmatched_data_requests").read()
    ) == Counter([(4,), (5,), (6,)])


def test_erasure_resumes_after_interruption_and_purges_subject_pii_from_all_files(
    spark, filled, requested, monkeypatch
):
    original_replace = Table.replace

    def interrupt_on_marts(table, *args):
        if table.name.startswith("dim_"):
            raise InterruptedError
        return original_replace(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace", interrupt_on_marts)
        erase_requested(spark, requested, filled)
    report_df = erase_requested(spark, requested, filled)
    assert {
        row.table_name: row[-2:]
        for row in report_df.filter("customer_id = 'ana' AND request_id = 3").collect()
    } == {
        "customer_pii": (1, 0),
        "raw_customers": (1, 0),
        "order_reviews": (2, 0),
        "dim_customers_anonymized": (1, 3),
        "dim_order_reviews": (2, 2),
        "dim_customers_crm": (1, 4),
    }
    assert report_df.count() == 6
    assert count_tuples(
        filled.table(Layer.AUDIT, "unmatched_erasure_requests").read()
    ) == Counter([(4,), (5,), (6,)])

    view_df = spark.table(
        filled.catalog_name(Layer.INTERMEDIATE, "int_customer_security")
    )
    assert [
        row.customer_id for row in view_df.filter("email_hash IS NULL").collect()
    ] == ["ana"]
    files = Path(filled.root.removeprefix("file:")).rglob("*.parquet")
    file_contents = str([pq.ParquetFile(path).read().to_pylist() for path in files])
    assert "of ana." not in file_contents and "name of ana later." in file_contents

    versions = [
        filled.table(layer, name).versions.current()
        for name, layer in ERASED_TABLES.items()
    ]
    erase_requested(spark, requested, filled)
    assert versions == [
        filled.table(layer, name).versions.current()
        for name, layer in ERASED_TABLES.items()
    ]


def test_versions_from_another_run_are_reported_but_not_deleted(
    spark, filled, requested
):
    next_run_warehouse = Warehouse(spark, filled.root, filled.prefix)
    with pytest.raises(ErasureError, match="6 old folders"):
        erase_requested(spark, requested, next_run_warehouse)
    leftovers = (
        next_run_warehouse.table(Layer.AUDIT, "erasure_leftovers").read().collect()
    )
    assert all(Path(row.path.removeprefix("file:")).exists() for row in leftovers)
    assert (
        next_run_warehouse.table(Layer.RESTRICTED, "dim_customers_crm")
        .read()
        .filter("email IS NULL")
        .count()
        == 1
    )
