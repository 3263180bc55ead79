"""Tests for streaming jobs with late data, duplicates, and a failure between writing and committing a batch."""

from collections import Counter
from datetime import date, datetime, timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from feira.storage.warehouse import Layer
from feira.streaming import feeds, jobs
from feira.streaming.feeds import LandingZone
from tests.sound import (
    PURCHASE_TIME,
    make_customer,
    order,
    make_payload,
    make_payment,
    make_rate,
    make_review,
)
from tests.support import create_raw_df, count_tuples, write_table


@pytest.fixture
def arrivals(tmp_path) -> LandingZone:
    return LandingZone(str(tmp_path), files_per_batch=1)


@pytest.fixture
def land(tmp_path):
    """Return a function that writes a table's rows to a new file in the landing zone."""
    file_counter = count()
    return lambda table, *rows: write_table(
        tmp_path / table / f"{next(file_counter)}.parquet", table, rows
    )


@pytest.fixture
def stop_and_resume(monkeypatch):
    """Return a function that fails a job between its next batch write and checkpoint commit, then restarts it."""

    def run_stream_with_failure(warehouse, name, stream, sink, *mode):
        def failing_sink(batch_df, batch_id):
            sink(batch_df, batch_id)
            raise InterruptedError

        feeds.run_stream(warehouse, name, stream, failing_sink, *mode)

    def run_with_restart(job, *args):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(jobs, "run_stream", run_stream_with_failure)
            job(*args)
        return job(*args)

    return run_with_restart


def test_aqe_is_enabled_in_stateful_stream_sink(spark, warehouse, arrivals, land):
    land("raw_orders", order("o1"), order("o1"))
    sink_calls = []

    def sink(batch_df, batch_id):
        sink_calls.append(
            (
                batch_df.count(),
                batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled"),
            )
        )

    feeds.run_stream(
        warehouse,
        "orders",
        feeds.deduplicate_stream(arrivals.stream(spark, "raw_orders")),
        sink,
        "update",
    )
    assert sink_calls == [(1, "true")]
    assert not any(spark.conf.get(key, None) for key in feeds.STATE_STORE_CONFIG)


def test_stale_payload_does_not_overwrite_newer_rate(
    spark, warehouse, arrivals, land, stop_and_resume
):
    monday, tuesday, wednesday = (date(2024, 12, day) for day in (2, 3, 4))
    initial_df = create_raw_df(
        spark,
        "exchange_rates",
        [
            make_rate(1, monday, 0.1),
            make_rate(2, monday, 0.2),
            make_rate(3, tuesday, 0.3),
        ],
    )
    land("rate_payloads", make_payload(1, {tuesday: 0.4}))
    jobs.upsert_arriving_rates(warehouse, arrivals, initial_df)
    stale_payload = make_payload(
        2, {tuesday: 0.5, wednesday: 0.6}, fetched_at=datetime(2024, 12, 5)
    )
    land("rate_payloads", stale_payload, make_payload(3, {}, http_status=None))

    history_df = stop_and_resume(
        jobs.upsert_arriving_rates, warehouse, arrivals, initial_df
    )
    expected = [(monday, 0.2, None), (tuesday, 0.4, 1), (wednesday, 0.6, 2)]
    assert count_tuples(
        history_df.select("rate_date", "exchange_rate", "payload_id")
    ) == Counter(expected)
    failed_df = warehouse.table(Layer.AUDIT, "failed_rate_answers").read()
    assert count_tuples(failed_df.select("payload_id", "outcome")) == Counter(
        [(3, "request_failed")]
    )


def test_customers_are_written_to_both_tables_exactly_once(
    warehouse, arrivals, land, stop_and_resume
):
    land("customer_pii", make_customer("c1"))
    land("customer_pii", make_customer("c2"), make_customer("c3", email=None))
    anonymized_df = stop_and_resume(
        jobs.protect_arriving_customers, warehouse, arrivals
    )

    pii_df = warehouse.table(Layer.RESTRICTED, "live_customers_crm").read()
    expected = [
        ("c1", "c1@correio.example"),
        ("c2", "c2@correio.example"),
        ("c3", None),
    ]
    assert count_tuples(pii_df.select("customer_id", "email")) == Counter(expected)
    assert count_tuples(anonymized_df.select("customer_id")) == count_tuples(
        pii_df.select("customer_id")
    )
    assert "correio" not in str(anonymized_df.collect())


def test_order_counts_ignore_late_duplicates(
    warehouse, arrivals, land, stop_and_resume
):
    later = PURCHASE_TIME + timedelta(hours=1)
    years_ago = datetime(2018, 11, 4, 0, 30)
    land(
        "raw_orders",
        order("o1"),
        order("o1"),
        order("undated", order_purchase_timestamp=None),
    )
    assert jobs.count_arriving_orders(warehouse, arrivals).first().order_count == 1
    land("raw_orders", order("o1"), order("o2", order_purchase_timestamp=later))
    land(
        "raw_orders",
        order("o1"),
        order("o3", order_purchase_timestamp=years_ago, order_status=None),
    )

    assert count_tuples(
        stop_and_resume(jobs.count_arriving_orders, warehouse, arrivals)
    ) == Counter(
        [
            (PURCHASE_TIME.date(), "shipped", 2, PURCHASE_TIME, later),
            (years_ago.date(), None, 1, years_ago, years_ago),
        ]
    )


def test_payments_are_accepted_or_quarantined_exactly_once(
    spark, warehouse, arrivals, land, stop_and_resume
):
    orders_df = create_raw_df(spark, "raw_orders", [order("o1"), order("o1")])
    incomplete = make_payment("lost", payment_type="pix", payment_value=None)
    land(
        "order_payments",
        make_payment("o1"),
        incomplete,
        make_payment("o1", payment_type="pix"),
    )
    land(
        "order_payments",
        make_payment("o1"),
        incomplete,
        make_payment("o1", payment_installments=0),
        make_payment("lost"),
    )

    validated_df = stop_and_resume(
        jobs.check_arriving_payments, warehouse, arrivals, orders_df
    )
    verdict_counts = Counter(row.verdict for row in validated_df.collect())
    assert verdict_counts == {
        "accepted": 2,
        "missing_value": 1,
        "unknown_type": 1,
        "unknown_order": 1,
    }
    assert (
        spark.table(warehouse.catalog_name(Layer.MARTS, "live_payments")).count() == 2
    )


def test_batch_compaction_does_not_drop_or_duplicate_rows(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(feeds, "MERGED_AT_ONCE", 2)
    table = warehouse.table(Layer.MARTS, "appended")
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        feeds.append_batch(table, spark.range(batch_id, batch_id + 1), batch_id)
    assert table.partitions() == ["3", "4"]
    assert sorted(row.id for row in spark.table(table.catalog_name).collect()) == list(
        range(5)
    )


def test_small_batch_prunes_unrelated_log_files(warehouse, arrivals, land, monkeypatch):
    land(
        "raw_orders",
        *(
            order(f"o{n}", order_purchase_timestamp=PURCHASE_TIME - timedelta(100 * n))
            for n in range(8)
        ),
    )
    land("order_reviews")
    jobs.alert_on_low_reviews(warehouse, arrivals)

    original_read_log = jobs.read_log_near
    log_dfs = []

    def read_log_spy(*args):
        log_dfs.append(original_read_log(*args))
        return log_dfs[-1]

    monkeypatch.setattr(jobs, "read_log_near", read_log_spy)
    answer_times = {n: str(PURCHASE_TIME - timedelta(100 * n - 1)) for n in (0, 7)}
    land(
        "order_reviews",
        *(
            make_review(
                n, f"o{n}", review_score=1, review_answer_timestamp=answer_times[n]
            )
            for n in answer_times
        ),
    )
    assert jobs.alert_on_low_reviews(warehouse, arrivals).count() == 2
    assert {
        row.order_id
        for row in warehouse.spark.read.parquet(*log_dfs[-1].inputFiles()).collect()
    } == {"o0", "o7"}


def test_alert_is_emitted_once_regardless_of_arrival_order(
    warehouse, arrivals, land, stop_and_resume
):
    def make_low_review(line_no: int, order_id: str, delay: timedelta) -> dict:
        return make_review(
            line_no,
            order_id,
            review_score=1,
            review_answer_timestamp=str(PURCHASE_TIME + delay),
        )

    one_second = timedelta(seconds=1)
    land("raw_orders", order("early"))
    land(
        "order_reviews",
        make_low_review(1, "late", timedelta(30)),
        make_low_review(2, "early", timedelta(0)),
        make_review(3, "late"),
    )
    assert [
        row.line_no for row in jobs.alert_on_low_reviews(warehouse, arrivals).collect()
    ] == [2]
    land("raw_orders", order("late"), order("late"), order("early"))
    land(
        "order_reviews",
        make_low_review(4, "early", timedelta(30) + one_second),
        make_low_review(5, "early", -one_second),
    )
    land("order_reviews", make_low_review(6, "early", timedelta(30)))

    alerts_df = stop_and_resume(jobs.alert_on_low_reviews, warehouse, arrivals)
    assert count_tuples(alerts_df.select("line_no", "order_id")) == Counter(
        [(1, "late"), (2, "early"), (6, "early")]
    )
