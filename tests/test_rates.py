"""Tests for maintaining the exchange rate history. The invalid API responses are synthetic."""

from collections import Counter
from datetime import date, datetime

import pytest

from feira.plans.marts import publish_rates_mart
from feira.rates.answers import Pair, rates_payload_audit
from feira.rates.history import (
    HISTORY_FILE,
    MissingRateError,
    rates_backfill,
    rates_daily_refresh,
    rates_first_load,
    rates_upsert_by_pair,
    get_refresh_window,
)
from feira.storage.warehouse import Layer
from tests.sound import make_payload, make_rate
from tests.support import read_csv_text, get_last_run_record, count_tuples, write_tables

HEADER = "date,source_currency,target_currency,exchange_rate"


def december_date(day: int) -> date:
    return date(2024, 12, day)


def collect_rates(history_df) -> Counter:
    return count_tuples(history_df.select("rate_date", "exchange_rate"))


def test_refresh_window_defaults_to_last_week_unless_both_bounds_are_given():
    assert (
        get_refresh_window(december_date(31))
        == get_refresh_window(december_date(31), start=december_date(1))
        == (december_date(24), december_date(31))
    )
    assert get_refresh_window(
        december_date(31), december_date(1), december_date(2)
    ) == (december_date(1), december_date(2))


def test_upsert_by_pair_merges_into_existing_history_and_is_idempotent(
    spark, warehouse, tmp_path
):
    first_batch = [
        make_payload(1, {december_date(2): 0.15}, "EUR"),
        make_payload(2, {december_date(2): 0.2}),
    ]
    second_batch = [
        make_payload(
            3,
            {december_date(2): 0.3, december_date(3): 0.4},
            fetched_at=datetime(2024, 12, 4),
        )
    ]
    initial_rates = [make_rate(1, december_date(2), 0.1)]
    rates_upsert_by_pair(
        spark,
        write_tables(
            tmp_path / "1", rate_payloads=first_batch, exchange_rates=initial_rates
        ),
        warehouse,
    )
    next_day_dir = write_tables(
        tmp_path / "2", rate_payloads=second_batch, exchange_rates=initial_rates
    )
    for _ in range(2):
        assert count_tuples(
            rates_upsert_by_pair(spark, next_day_dir, warehouse).drop("source_currency")
        ) == Counter(
            [
                ("EUR", december_date(2), 0.15, 1, 0.15, 0.15),
                ("USD", december_date(2), 0.2, 3, 0.1, 0.3),
                ("USD", december_date(3), 0.4, 1, 0.4, 0.4),
            ]
        )


def test_payload_audit_classifies_response_bodies(spark, tmp_path):
    expected_outcomes = {
        ' {"x": [{}], "rates": {"2024-12-24": {"EUR": "?", "USD": 1e-3}}}\n': "ok",
        '{"base": "BRL", "base": "BRL", "rates": {"2024-12-24": {"USD": 1}}}': "ok",
        '{"base": "BRL", "base": "BRL", "rates": {"2024-12-24": {"USD": 1}}': "malformed",
        '{"rates": {"2024-12-24": {"USD": 1}}}, "end of body"] junk': "malformed",
        '{"rates": {"2024-12-24": {"USD": 1}}} {}': "malformed",
        '{"rates": {"2024-12-24": {"USD": 1}}}, 1': "malformed",
        "{'rates': {'2024-12-24': {'USD': 1}}}": "malformed",
        '{"rates": {"2024-12-24": {"USD": NaN}}}': "malformed",
        '[{"rates": {"2024-12-24": {"USD": 1}}}]': "malformed",
        '{"rates": {"2024-12-24": {}, "yesterday": {"USD": 1}}}': "malformed",
        '{"rates": {"2024-12-24": [1]}}': "malformed",
        '{"rates": false}': "malformed",
        '{"RATES": {"2024-12-24": {"USD": 1}}}': "no_rates",
        '{"rates": {"2024-12-24": {"USD": [1]}}}': "missing_target",
        '{"rates": {"2024-12-24": {"USD": "1"}}}': "missing_target",
    }
    payloads = [
        make_payload(payload_id, {}, body=body)
        for payload_id, body in enumerate(expected_outcomes)
    ]
    audit_df = rates_payload_audit(
        spark, write_tables(tmp_path, rate_payloads=payloads)
    ).orderBy("payload_id")
    assert (
        dict(
            zip(
                expected_outcomes,
                (row.outcome for row in audit_df.collect()),
                strict=True,
            )
        )
        == expected_outcomes
    )


def test_refresh_rewrites_sorted_history_and_mart_reads_it(spark, warehouse, tmp_path):
    existing_rates = [
        make_rate(1, None, 0.1),
        make_rate(2, december_date(27), 0.2),
        make_rate(4, december_date(2), 0.4),
        make_rate(3, december_date(2), 0.3),
    ]
    payloads = [
        make_payload(1, {december_date(27): 0.5, december_date(23): 0.6}),
        make_payload(2, {december_date(27): 0.7}, fetched_at=datetime(2024, 12, 28)),
        make_payload(3, {}, http_status=503),
    ]
    rates_daily_refresh(
        spark,
        write_tables(tmp_path, exchange_rates=existing_rates, rate_payloads=payloads),
        warehouse,
    )

    history_folder = warehouse.folder(Layer.FILES, HISTORY_FILE)
    expected_lines = [
        HEADER,
        '2024-12-02,"BRL","USD",0.4',
        '2024-12-27,"BRL","USD",0.5',
        ',"BRL","USD",0.1',
    ]
    assert read_csv_text(history_folder).splitlines() == expected_lines
    assert (
        get_last_run_record(warehouse, "rate_history").items()
        >= {"fetched_rows": "2", "merged_rows": "3"}.items()
    )
    failed_df = (
        warehouse.table(Layer.AUDIT, "rate_answers").read().filter("outcome != 'ok'")
    )
    assert count_tuples(failed_df.select("payload_id", "outcome")) == Counter(
        [(3, "request_failed")]
    )
    mart_df = publish_rates_mart(warehouse, history_folder.current_path())
    assert count_tuples(mart_df.select("date", "exchange_rate")) == Counter(
        [(december_date(2), 0.4), (december_date(27), 0.5), (None, 0.1)]
    )


def test_refresh_includes_quotes_outside_payload_request_range(spark, tmp_path):
    old_range = {"start_date": date(2020, 1, 1), "end_date": date(2020, 1, 8)}
    escaped_body = '{"rates": {"2024' + "\\" + 'u002d12-30": {"USD": 0.2}}}'
    payloads = [
        make_payload(1, {december_date(27): 0.1}, **old_range),
        make_payload(2, {}, body=escaped_body, **old_range),
    ]
    history_df = rates_daily_refresh(
        spark, write_tables(tmp_path, rate_payloads=payloads)
    )
    assert collect_rates(history_df) == Counter(
        [(december_date(27), 0.1), (december_date(30), 0.2)]
    )


@pytest.mark.parametrize(
    ("job", "rows"),
    [(rates_daily_refresh, 2), (rates_backfill, 1), (rates_first_load, 0)],
)
def test_history_is_not_written_without_new_rates(
    spark, warehouse, tmp_path, job, rows
):
    existing_rates = [
        make_rate(1, december_date(2), 0.1),
        make_rate(2, december_date(2), 0.1),
    ]
    payloads = [make_payload(1, {}), make_payload(2, {}, http_status=404)]
    assert (
        job(
            spark,
            write_tables(
                tmp_path, exchange_rates=existing_rates, rate_payloads=payloads
            ),
            warehouse,
        ).count()
        == rows
    )
    assert warehouse.folder(Layer.FILES, HISTORY_FILE).current() is None


def test_missing_currency_raises_in_strict_mode_and_logs_error_otherwise(
    spark, warehouse, tmp_path, caplog
):
    payloads = [
        make_payload(1, {december_date(27): 0.1}),
        make_payload(2, {december_date(30): 0.2}, "EUR", target_currency="USD"),
    ]
    data_dir = write_tables(tmp_path, rate_payloads=payloads)
    with pytest.raises(MissingRateError):
        rates_daily_refresh(spark, data_dir, warehouse, strict=True)
    assert warehouse.folder(Layer.FILES, HISTORY_FILE).current() is None

    caplog.clear()
    assert collect_rates(rates_daily_refresh(spark, data_dir, warehouse)) == Counter(
        [(december_date(27), 0.1)]
    )
    assert [
        record.levelname
        for record in caplog.records
        if "missing_target" in record.message
    ] == ["ERROR"]


def test_first_load_keeps_duplicates_and_next_merge_keeps_latest(
    spark, warehouse, tmp_path
):
    payloads = [
        make_payload(2, {december_date(2): 0.2, december_date(27): 0.3}),
        make_payload(1, {december_date(2): 0.9}),
    ]
    data_dir = write_tables(tmp_path, rate_payloads=payloads)
    assert rates_first_load(spark, data_dir, warehouse).count() == 3
    assert collect_rates(rates_daily_refresh(spark, data_dir, warehouse)) == Counter(
        [(december_date(2), 0.2), (december_date(27), 0.3)]
    )


def test_backfill_reports_empty_chunks_and_is_idempotent(spark, sound, warehouse):
    csv_outputs = []
    for _ in range(2):
        rates_backfill(
            spark,
            sound,
            warehouse,
            start=date(2024, 9, 1),
            end=december_date(31),
            file_name="other.csv",
        )
        csv_outputs.append(read_csv_text(warehouse.folder(Layer.FILES, "other.csv")))
    assert csv_outputs[0] == csv_outputs[1]
    assert (
        get_last_run_record(warehouse, "rates_backfill")["empty_chunks"]
        == '["2024-09-01 to 2024-11-30"]'
    )


def test_non_default_pair_requires_separate_history_file(spark, warehouse, tmp_path):
    data_dir = write_tables(
        tmp_path,
        rate_payloads=[
            make_payload(1, {december_date(2): 0.1}),
            make_payload(2, {december_date(2): 0.2}, "EUR"),
        ],
    )
    with pytest.raises(ValueError, match="of its own"):
        rates_first_load(spark, data_dir, warehouse, pair=Pair("BRL", "EUR"))
    history_df = rates_first_load(
        spark, data_dir, warehouse, "euros.csv", Pair.parse("BRL/EUR")
    )
    assert count_tuples(history_df) == Counter([(december_date(2), "BRL", "EUR", 0.2)])
