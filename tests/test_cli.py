"""Tests for the CLI, using the test Spark session."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest

from feira import cli
from feira.rates.answers import Pair
from feira.storage.warehouse import Layer
from tests.sound import make_valid_tables
from tests.support import write_exports


@pytest.fixture
def run(spark, warehouse, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda job, *options: cli.main(
        [job, "--warehouse", warehouse.root, "--prefix", warehouse.prefix, *options]
    )


def parse(command: str):
    return cli.build_parser().parse_args([*command.split(), "--warehouse", "anywhere"])


def test_every_job_prints_help(capsys):
    parser = cli.build_parser()
    for name in cli.JOBS:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name, "--help"])
        assert exc_info.value.code == 0
        assert "--warehouse" in capsys.readouterr().out


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in cli.JOBS if f"`{name}`" not in jobs_doc] == []


def test_options_are_parsed_to_job_parameter_types():
    backfill_args = parse(
        "rates_backfill --start 2024-01-02 --end 2024-02-03 --pair BRL/EUR"
    )
    assert (backfill_args.start, backfill_args.pair) == (
        date(2024, 1, 2),
        Pair("BRL", "EUR"),
    )
    assert parse("source_freshness --max-age 1.5").max_age == timedelta(minutes=90)
    changes_args = parse("table_changes --table t --layer raw --keys a b")
    assert (changes_args.layer, changes_args.keys) == (Layer.RAW, ["a", "b"])
    assert datetime.now(UTC).date() - parse("daily_run").run_date <= timedelta(days=1)


def test_backfill_requires_start_and_end_dates(capsys):
    with pytest.raises(SystemExit):
        parse("rates_backfill")
    assert "required: --start, --end" in capsys.readouterr().err


def test_report_reads_raw_layer_and_is_saved_under_job_name(
    run, warehouse, tmp_path, capsys
):
    landing_dir = write_exports(tmp_path, **make_valid_tables())
    run(
        "load_exports",
        "--data",
        landing_dir,
        "--files",
        "order_items.csv",
        "order_payments.csv",
    )
    run("payment_reconciliation", "--show", "5")
    assert warehouse.table(Layer.AUDIT, "payment_reconciliation").read().count() == 2
    assert "overpaid" in capsys.readouterr().out


def test_failed_checks_set_exit_code(run, sound, awkward):
    assert run("source_checks", "--data", sound) == 0
    assert run("warehouse_build", "--data", awkward) == cli.EXIT_CHECKS_FAILED


def test_rotating_secret_file_changes_every_pseudonym(run, sound, warehouse, tmp_path):
    # Dummy secrets, used only in this test.
    for secret in ("first secret\n", "second secret\n"):
        (tmp_path / "secret").write_text(secret)
        run(
            "keyed_pseudonyms",
            "--data",
            sound,
            "--secret-file",
            str(tmp_path / "secret"),
        )
    run("table_changes", "--table", "dim_customers_keyed", "--keys", "customer_id")
    changes_df = warehouse.table(Layer.AUDIT, "dim_customers_keyed_changes").read()
    assert [row.changed_columns for row in changes_df.collect()] == [
        "email_id,phone_id"
    ] * 2
