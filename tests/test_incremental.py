"""Tests for incremental merges into stored tables and change reporting."""

from collections import Counter
from datetime import datetime

import pytest

from feira.plans.changes import report_changes
from feira.plans.incremental import merge_reviews, refresh_order_months
from feira.plans.status_history import order_status_history
from feira.storage.warehouse import Layer
from tests.awkward import EXPORT_TIMES, make_edge_case_tables
from tests.sound import order, make_review
from tests.support import (
    get_last_run_record,
    get_query_plan,
    create_raw_df,
    count_tuples,
    write_tables,
)


def make_order_in_month(order_id: str, month: int | None, **overrides) -> dict:
    """Build an order placed in the first UTC minute of a month, which is still the previous month in Brazil."""
    return order(
        order_id,
        order_purchase_timestamp=month and datetime(2024, month, 1),
        **overrides
    )


def test_merge_reviews_is_idempotent_and_empty_batch_is_noop(spark, warehouse):
    table = warehouse.table(Layer.RAW, "current_reviews")
    merge_reviews(
        warehouse,
        create_raw_df(spark, "order_reviews", [make_review(8), make_review(9)]),
    )
    updated_reviews = [
        make_review(1, review_id="r9", review_score=1),
        make_review(2, review_id="r9", review_score=None),
    ]
    batch_df = create_raw_df(spark, "order_reviews", [*updated_reviews, make_review(3)])

    merged_df = merge_reviews(warehouse, batch_df).select(
        "review_id", "review_score", "action"
    )
    assert count_tuples(merged_df) == Counter(
        [("r8", 5, "kept"), ("r9", None, "updated"), ("r3", 5, "inserted")]
    )
    assert " Exchange " not in get_query_plan(
        merged_df
    ) and "Aggregate" not in get_query_plan(merged_df)
    assert get_last_run_record(warehouse, "merge_reviews") == {
        "stored_rows": "2",
        "batch_rows": "3",
        "merged_rows": "3",
    }
    changes_df = report_changes(table, ["review_id"]).select(
        "review_id", "change", "changed_columns"
    )
    assert count_tuples(changes_df) == Counter(
        [("r9", "changed", "line_no,review_score"), ("r3", "added", None)]
    )

    for rerun_df in (batch_df, batch_df.limit(0)):
        merge_reviews(warehouse, rerun_df)
        assert report_changes(table, ["review_id"]).isEmpty()


def test_reappearing_status_starts_new_validity_interval(spark, tmp_path):
    t1, t2, t3, t4 = EXPORT_TIMES[:4]
    snapshots = [
        (t1, "a", "x"),
        (t1, "a", None),
        (t2, "a", None),
        (t3, "b", "x"),
        (t4, "a", None),
    ]
    rows = [
        {
            "line_no": line_no,
            "exported_at": exported_at,
            "order_id": order_id,
            "order_status": status,
        }
        for line_no, (exported_at, order_id, status) in enumerate(
            [*snapshots, (t4, "b", "X")]
        )
    ]
    assert count_tuples(
        order_status_history(spark, write_tables(tmp_path, order_exports=rows))
    ) == Counter(
        [
            ("a", 1, None, t1, t3, False, "removed"),
            ("a", 2, None, t4, None, True, None),
            ("b", 1, "x", t3, t4, False, "changed"),
            ("b", 2, "X", t4, None, True, None),
        ]
    )


def test_incremental_and_replayed_exports_match_full_history_rebuild(
    spark, warehouse, awkward, tmp_path
):
    exports = make_edge_case_tables()["order_exports"]
    for i, exported_at in enumerate([*EXPORT_TIMES, EXPORT_TIMES[2]]):
        export_dir = write_tables(
            tmp_path / str(i),
            order_exports=[row for row in exports if row["exported_at"] == exported_at],
        )
        history_df = order_status_history(spark, export_dir, warehouse)
    assert count_tuples(history_df) == count_tuples(
        order_status_history(spark, awkward)
    )
    late_export_dir = write_tables(
        tmp_path / "late",
        order_exports=[exports[0] | {"exported_at": datetime(2018, 11, 5)}],
    )
    with pytest.raises(ValueError, match="older"):
        order_status_history(spark, late_export_dir, warehouse)


def test_only_affected_partitions_are_rewritten_even_when_order_changes_month(
    spark, warehouse
):
    table = warehouse.table(Layer.MARTS, "orders_by_month")
    initial_orders = [
        make_order_in_month("quiet", 1),
        make_order_in_month("moves", 2),
        make_order_in_month("arrives", 3),
        make_order_in_month("stays", 3),
        make_order_in_month("undated", None),
    ]
    refresh_order_months(warehouse, create_raw_df(spark, "raw_orders", initial_orders))
    initial_files = set(table.read().inputFiles())
    updated_orders = [
        make_order_in_month("moves", 4),
        make_order_in_month(
            "arrives", 3, order_delivered_customer_date=datetime(2024, 4, 2)
        ),
    ]
    batch_df = create_raw_df(spark, "raw_orders", updated_orders * 2)

    for _ in range(2):
        assert count_tuples(refresh_order_months(warehouse, batch_df)) == Counter(
            [
                ("2024-01", 1, 0, 0, False),
                ("2024-03", 2, 1, 1, True),
                ("2024-04", 1, 0, 1, True),
                ("unknown", 1, 0, 0, False),
            ]
        )
    unchanged_files = {
        path for path in initial_files if "=2024-01/" in path or "=unknown/" in path
    }
    assert initial_files & set(table.read().inputFiles()) == unchanged_files
    assert spark.table(table.catalog_name).count() == len(initial_orders)
