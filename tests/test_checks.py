"""Tests for each data quality check type on valid and invalid rows, and for schema contracts."""

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from feira.models.lineage import MODELS
from feira.quality.checks import (
    Check,
    ColumnRef,
    CheckType,
    Stage,
    find_failing_values,
    run_checks,
)
from feira.quality.contracts import (
    ContractError,
    publish_valid_candidates,
    enforce_contract,
)
from feira.quality.monitoring import daily_volume_anomalies
from feira.quality.quarantine import order_items_quarantine
from feira.quality.reports import read_relations
from feira.quality.rules import (
    CONSTRAINTS,
    CONVERSION_CHECKS,
    SOURCE_CHECKS,
    STAGING_CHECKS,
)
from feira.sources.tables import read_table
from feira.storage.frames import create_local_df
from feira.storage.warehouse import Layer
from tests.sound import make_order_item, order, make_valid_tables
from tests.support import count_tuples, write_tables

CHILD = ColumnRef("child", "key")
PARENT = ColumnRef("parent", "key")


def make_check(check_type: CheckType, column_ref: ColumnRef = CHILD, **kwargs) -> Check:
    return Check(Stage.SOURCE, column_ref.relation, check_type, column_ref, **kwargs)


@pytest.fixture
def relations(spark):
    keys = {
        "child": ["a", "a", "a", "b", "b", "", "2024-01-01", None, None],
        "parent": ["a", "a", "z", None],
    }
    return {
        name: create_local_df(spark, zip(values), "key string")
        for name, values in keys.items()
    }


def test_each_check_type_reports_expected_failure_count(relations):
    expected = {
        make_check(CheckType.NOT_NULL): 2,
        make_check(CheckType.UNIQUE): 2,
        make_check(CheckType.PRIMARY_KEY): 7,
        make_check(CheckType.ACCEPTED_VALUES, accepted=("b", "z")): 3,
        make_check(CheckType.VALID_TIME): 6,
        make_check(CheckType.RELATIONSHIPS, parent=PARENT): 4,
        make_check(CheckType.FOREIGN_KEY, PARENT, parent=CHILD): 1,
        make_check(CheckType.UNIQUE, PARENT): 1,
    }
    assert [
        result.failures for result in run_checks(list(expected), relations)
    ] == list(expected.values())


def test_relationship_check_finds_orphans_when_parent_has_no_checks(relations):
    orphans_df = find_failing_values(
        [make_check(CheckType.RELATIONSHIPS, parent=PARENT)], relations
    )
    assert count_tuples(orphans_df.select("value", "row_count")) == Counter(
        [("b", 2), ("", 1), ("2024-01-01", 1)]
    )


def test_valid_data_passes_every_declared_check(spark, sound):
    assert (len(SOURCE_CHECKS), len(STAGING_CHECKS), len(CONSTRAINTS)) == (45, 24, 19)
    checks = SOURCE_CHECKS + STAGING_CHECKS + CONVERSION_CHECKS + CONSTRAINTS
    assert [
        result
        for result in run_checks(checks, read_relations(spark, sound, checks))
        if not result.passed
    ] == []


def test_publishes_only_candidates_that_satisfy_contract(spark, sound, warehouse):
    model = MODELS["stg_order_payments"]
    valid_df = model.derive(read_table(spark, sound, "order_payments"))
    drifted_df = valid_df.withColumnRenamed("payment_type", "method").withColumn(
        "payment_value", F.lit(1.0)
    )
    report_df = publish_valid_candidates(
        warehouse,
        model,
        {"reordered": valid_df.select(valid_df.columns[::-1]), "drifted": drifted_df},
    )

    assert count_tuples(
        report_df.filter("verdict != 'ok'").select("column_name", "verdict")
    ) == Counter(
        [
            ("payment_type", "missing"),
            ("method", "unexpected"),
            ("payment_value", "wrong_type"),
        ]
    )
    assert warehouse.table(Layer.STAGING, "stg_order_payments_reordered").exists()
    assert not warehouse.table(Layer.STAGING, "stg_order_payments_drifted").exists()
    with pytest.raises(ContractError):
        enforce_contract(model, drifted_df)


def test_quarantine_preserves_raw_values_and_is_overwritten_on_rerun(
    spark, sound, warehouse, tmp_path
):
    invalid_item = make_order_item("lost", shipping_limit_date="amanhã", price=None)
    data_dir = write_tables(
        tmp_path,
        **make_valid_tables()
        | {"order_items": [make_order_item("o1"), make_order_item("o1"), invalid_item]},
    )
    quarantine_table = warehouse.table(Layer.QUARANTINE, "order_items")
    clean_table = warehouse.table(Layer.RAW, "order_items_clean")

    order_items_quarantine(spark, data_dir, warehouse)
    assert quarantine_table.read().first().asDict() == invalid_item | {
        "reasons": "bad_order,bad_deadline,no_price",
        "copies": 1,
    }
    assert [row.asDict() for row in clean_table.read().collect()] == [
        make_order_item("o1") | {"copies": 2}
    ]

    order_items_quarantine(spark, sound, warehouse)
    assert (quarantine_table.read().count(), clean_table.read().count()) == (0, 3)


def test_volume_anomalies_flag_drops_and_spikes_but_not_weekly_seasonality(
    spark, tmp_path
):
    *days, today = [datetime(2024, 1, 1) + timedelta(offset) for offset in range(45)]
    missing_day = days[30]
    spike_day = days[32]
    yesterday = days[-1]
    volumes = {day: 5 if day.isoweekday() == 7 else 50 for day in days} | {
        missing_day: 0,
        spike_day: 100,
        yesterday: 0,
    }
    orders = [
        order(f"{day} {n}", order_purchase_timestamp=day)
        for day in days
        for n in range(volumes[day])
    ]
    report_df = daily_volume_anomalies(
        spark, write_tables(tmp_path, raw_orders=orders), today.date()
    )
    alerts_df = report_df.filter("verdict IN ('drop', 'spike')").select(
        "row_date", "verdict"
    )
    assert count_tuples(alerts_df) == Counter(
        [
            (missing_day.date(), "drop"),
            (spike_day.date(), "spike"),
            (yesterday.date(), "drop"),
        ]
    )
