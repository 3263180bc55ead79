"""Tests for publishing and quality gates in the warehouse build, the daily run and single-mart builds."""

import json
from collections import Counter
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feira.defaults import RUN_DATE
from feira.models.lineage import MARTS, MODELS, STAGING_VIEWS
from feira.plans.build import attach_source, register_view, warehouse_build
from feira.plans.daily import run_daily
from feira.plans.marts import dim_order_items, dim_order_payments, int_customer_security
from feira.plans.sampling import PARENT_TABLES, ci_sample
from feira.quality.checks import CheckType, run_checks
from feira.quality.contracts import ContractError
from feira.quality.reports import read_relations
from feira.quality.rules import CONVERSION_CHECKS, SOURCE_CHECKS, STAGING_CHECKS
from feira.sources.tables import read_table
from feira.storage.catalog import find_passthrough_columns
from feira.storage.frames import create_local_df
from feira.storage.warehouse import Layer, Warehouse
from tests.sound import (
    make_order_item,
    order,
    make_payment,
    make_geolocation,
    make_review,
    make_seller,
    make_valid_tables,
)
from tests.support import (
    JOB_ERRORS,
    assert_same_rows,
    count_failed_checks_in_duckdb,
    collect_dicts,
    get_table_tags,
    count_tuples,
    write_exports,
    write_tables,
)


def get_unbuilt_models(report_df) -> dict[str, str]:
    return {
        row.model_name: row.status
        for row in report_df.collect()
        if row.status != "built"
    }


def failures(warehouse: Warehouse, report_name: str) -> set[tuple]:
    failed_checks_df = (
        warehouse.table(Layer.AUDIT, report_name).read().filter("NOT passed")
    )
    return set(
        count_tuples(
            failed_checks_df.select(
                "table_name", "column_name", "check_name", "failures"
            )
        )
    )


@pytest.fixture
def drifted(tmp_path) -> str:
    """Write otherwise valid data with schema drift: ``payment_installments`` is a double and ``seller_city`` is missing."""
    write_tables(tmp_path, **make_valid_tables())
    payments, sellers = (
        pq.read_table(tmp_path / f"{name}.parquet")
        for name in ("order_payments", "sellers")
    )
    float_installments = payments["payment_installments"].cast(pa.float64())
    pq.write_table(
        payments.set_column(3, "payment_installments", float_installments),
        tmp_path / "order_payments.parquet",
    )
    pq.write_table(sellers.drop_columns("seller_city"), tmp_path / "sellers.parquet")
    return str(tmp_path)


def test_valid_data_builds_every_model_in_its_layer(spark, sound, warehouse):
    report_df = warehouse_build(spark, sound, warehouse)
    expected = [
        (name, "built", len(make_valid_tables()[model.source_table]))
        for name, model in MODELS.items()
    ]
    assert count_tuples(
        report_df.select("model_name", "status", "row_count")
    ) == Counter(expected)

    for name, model in MODELS.items():
        qualified_name = warehouse.catalog_name(model.layer, name)
        assert spark.catalog.getTable(qualified_name).tableType == (
            "VIEW" if model.is_view else "EXTERNAL"
        )
        assert count_tuples(spark.table(qualified_name)) == count_tuples(
            model.derive(read_table(spark, sound, model.source_table))
        )
    tag_counts = Counter(
        get_table_tags(spark, warehouse.catalog_name(mart.layer, mart.name))
        for mart in MARTS
    )
    assert tag_counts == {"analytics": 10, "pii,sensitive": 1}


def test_failed_check_skips_only_downstream_models_and_keeps_previous_versions(
    spark, sound, warehouse, tmp_path
):
    tables = make_valid_tables()
    tables["sellers"].append(make_seller("s2", seller_state="XX"))
    tables["order_items"].append(
        make_order_item("o2", 2, shipping_limit_date="2024-02-30")
    )
    tables["raw_orders"].append(order("o3"))
    tables["products"].append({"product_id": "p2", "product_photos_qty": float("inf")})
    warehouse_build(spark, sound, warehouse)

    assert get_unbuilt_models(
        warehouse_build(spark, write_tables(tmp_path, **tables), warehouse)
    ) == {
        "stg_sellers": "skipped",
        "dim_sellers": "skipped",
        "stg_order_items": "failed",
        "dim_order_items": "skipped",
    }
    assert failures(warehouse, "build_checks") == {
        ("sellers", "seller_state", "accepted_values", 1),
        ("order_items", "shipping_limit_date", "valid_time", 1),
        ("products", "product_photos_qty", "whole_number", 1),
    }
    expected = {
        "dim_sellers": 1,
        "dim_order_items": 3,
        "dim_order": 3,
        "dim_products": 2,
    }
    assert {
        name: spark.table(warehouse.catalog_name(Layer.MARTS, name)).count()
        for name in expected
    } == expected


def test_unbuilt_models_match_reference_sql_check_failures(spark, data_dir):
    source_failures, staging_failures = count_failed_checks_in_duckdb(data_dir)
    assert get_unbuilt_models(warehouse_build(spark, data_dir)) == {
        name: (
            "failed"
            if model.layer == Layer.STAGING and not source_failures[model.source_table]
            else "skipped"
        )
        for name, model in MODELS.items()
        if model.source_table in source_failures + staging_failures
    }


def test_registered_views_match_model_output(spark, awkward, warehouse):
    for view in (model for model in MODELS.values() if model.is_view):
        raw_df = attach_source(warehouse, awkward, view.source_table)
        assert_same_rows(
            collect_dicts(register_view(warehouse, view)),
            collect_dicts(view.derive(raw_df)),
        )


def test_schema_drift_fails_staging_view(spark, drifted, warehouse):
    assert get_unbuilt_models(warehouse_build(spark, drifted, warehouse)) == {
        "stg_order_payments": "failed",
        "dim_order_payments": "skipped",
        "stg_sellers": "failed",
        "dim_sellers": "skipped",
    }


def test_staging_checks_skip_column_that_violates_contract(spark, warehouse, tmp_path):
    data_dir = write_tables(tmp_path, **make_valid_tables())
    path = tmp_path / "order_payments.parquet"
    pq.write_table(
        pq.read_table(path).set_column(2, "payment_type", pa.array([1, 2])), path
    )
    warehouse_build(spark, data_dir, warehouse)
    assert failures(warehouse, "build_checks") == {
        ("order_payments", None, "contract", None)
    }


def test_passthrough_columns_exclude_transformed_columns(spark):
    raw_df = create_local_df(
        spark, [], "code string, city string, day date, price double"
    )
    view_df = raw_df.select(
        "code",
        F.col("city").alias("town"),
        F.trim("city").alias("city"),
        F.col("day").cast("date").alias("date"),
        F.col("price").cast("bigint"),
    )
    assert find_passthrough_columns(raw_df, view_df) == {
        "code": "code",
        "town": "city",
        "date": "day",
    }


def test_single_mart_build_rejects_schema_drift(spark, drifted, warehouse):
    with pytest.raises(ContractError, match="payment_installments"):
        dim_order_payments(spark, drifted, warehouse)
    assert not warehouse.table(Layer.MARTS, "dim_order_payments").exists()


def test_single_mart_build_reports_values_coerced_to_null(
    spark, warehouse, tmp_path, caplog
):
    data_dir = write_tables(
        tmp_path,
        **make_valid_tables()
        | {"order_items": [make_order_item("o1", shipping_limit_date="")]},
    )
    assert (
        dim_order_items(spark, data_dir, warehouse).first().shipping_limit_date is None
    )
    assert failures(warehouse, "dim_order_items_checks") == {
        ("order_items", "shipping_limit_date", "valid_time", 1)
    }
    assert [
        record.levelname for record in caplog.records if "valid_time" in record.message
    ] == ["ERROR"]


def test_security_view_is_not_materialized(spark, sound, tmp_path):
    assert (
        int_customer_security(
            spark, sound, Warehouse(spark, str(tmp_path), "views_only")
        ).count()
        == 2
    )
    # Only metadata is written: the descriptions and the build markers for the two views.
    files = [path for path in tmp_path.rglob("[!.]*") if path.is_file()]
    assert [json.loads(path.read_text())["folders"] for path in files] == [[]] * 3
    assert not any("correio" in path.read_text().lower() for path in files)


def test_ci_build_on_sample_does_not_modify_production_tables(spark, sample, warehouse):
    ci_sample(spark, sample, warehouse, with_lookups=True)
    ci_warehouse = warehouse.with_prefix(f"{warehouse.prefix}_ci")
    sampled_dir = ci_warehouse.location(Layer.RAW)
    for parent, (child, join_key) in PARENT_TABLES.items():
        expected_df = read_table(spark, sample, parent).join(
            read_table(spark, sampled_dir, child), join_key, "semi"
        )
        assert count_tuples(read_table(spark, sampled_dir, parent)) == count_tuples(
            expected_df
        )

    warehouse_build(spark, sampled_dir, ci_warehouse)
    for mart in ("dim_products", "dim_geolocation", "dim_product_category_translation"):
        assert ci_warehouse.table(Layer.MARTS, mart).read().count() > 0
        assert not warehouse.table(Layer.MARTS, mart).exists()


def test_daily_run_is_idempotent_and_fails_on_malformed_file(
    spark, warehouse, tmp_path
):
    landing_dir = write_exports(tmp_path, **make_valid_tables())
    rates_table = warehouse.table(Layer.MARTS, "dim_exchange_rates")
    orders_table = warehouse.table(Layer.MARTS, "dim_order")

    first_run_df = run_daily(warehouse, landing_dir, RUN_DATE)
    (tmp_path / "vendors.csv").write_bytes((tmp_path / "sellers.csv").read_bytes())
    # Simulate a truncated record.
    (tmp_path / "sellers.csv").write_text("a,b,c,d\ns1,010")
    second_run_df = run_daily(
        warehouse, landing_dir, RUN_DATE, renamed=["sellers=vendors.csv"]
    )
    assert count_tuples(first_run_df) == count_tuples(second_run_df)
    assert count_tuples(
        second_run_df.select(
            "failed_source_checks", "failed_staging_checks", "published"
        )
    ) == {(0, 0, True): 11}
    expected = {
        date(2024, 12, 20): 0.16,
        date(2024, 12, 27): 0.18,
        date(2024, 12, 30): 0.19,
    }
    assert count_tuples(rates_table.read().select("date", "exchange_rate")) == Counter(
        expected.items()
    )

    published_version = orders_table.versions.current()
    with pytest.raises(JOB_ERRORS):
        run_daily(warehouse, landing_dir, RUN_DATE)
    assert orders_table.versions.current() == published_version


def test_daily_run_rescans_only_for_checks_not_already_computed(
    warehouse, tmp_path, monkeypatch
):
    scan_counts = Counter()
    null_checked_relations = set()

    def run_checks_spy(checks, relations):
        scan_counts.update(
            {field.relation for check in checks for field in check.fields_read}
        )
        null_checked_relations.update(
            check.field.relation for check in checks if check.kind == CheckType.NOT_NULL
        )
        return run_checks(checks, relations)

    monkeypatch.setattr("feira.plans.build.run_checks", run_checks_spy)
    run_daily(warehouse, write_exports(tmp_path, **make_valid_tables()), RUN_DATE)
    computed_key_views = {"stg_order_items", "stg_order_payments"}
    assert scan_counts == Counter(
        (STAGING_VIEWS.keys() - {"geolocation"}) | computed_key_views
    )
    assert null_checked_relations == {"exchange_rates", *computed_key_views}
    expected = Counter(
        check.finding(0) for check in SOURCE_CHECKS + STAGING_CHECKS + CONVERSION_CHECKS
    )
    assert count_tuples(warehouse.table(Layer.AUDIT, "build_checks").read()) == expected


def test_daily_run_check_results_match_standalone_stage_checks(
    spark, warehouse, tmp_path
):
    # Inject synthetic nulls, duplicates and invalid values.
    tables = make_valid_tables() | {"category_translation": []}
    tables["geolocation"] += [make_geolocation(3, geolocation_lat=None), {}]
    tables["raw_orders"] += [order("o1"), order(None)]
    tables["order_items"] += [
        make_order_item("o1", 2),
        make_order_item("o2", 2, price=None, shipping_limit_date="soon"),
    ]
    tables["order_payments"] += [make_payment("o1", payment_type="pix")] * 2
    tables["order_reviews"] += [
        make_review(3, review_score=9, review_creation_date="2024-02-30")
    ] * 2
    run_daily(warehouse, write_exports(tmp_path, **tables), RUN_DATE)

    def run_standalone_checks(checks):
        return run_checks(
            checks, read_relations(spark, warehouse.location(Layer.RAW), checks)
        )

    source_results = run_standalone_checks(SOURCE_CHECKS)
    failed_tables = {
        result.table_name for result in source_results if not result.passed
    }
    staging_results = run_standalone_checks(
        [
            check
            for check in STAGING_CHECKS + CONVERSION_CHECKS
            if check.table not in failed_tables
        ]
    )
    assert failed_tables == {"geolocation", "raw_orders"}
    assert sum(not result.passed for result in staging_results) == 7
    assert count_tuples(warehouse.table(Layer.AUDIT, "build_checks").read()) == Counter(
        source_results + staging_results
    )
