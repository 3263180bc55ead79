"""Daily pipeline: refresh exchange rates, load the exports, then validate and publish."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from feira.models.lineage import MARTS, STAGING_VIEWS
from feira.plans.build import build_models
from feira.quality.checks import ColumnRef, Stage
from feira.rates.history import (
    HISTORY_FILE,
    RateHistory,
    refresh_raw_rates,
    get_refresh_window,
)
from feira.session import run_concurrently
from feira.sources.csv_files import read_csv
from feira.sources.loading import DAILY_FILES, load_files, get_null_counts
from feira.sources.schemas import SCHEMAS
from feira.sources.tables import read_table
from feira.storage.files import HadoopFileSystem
from feira.storage.warehouse import Layer, Warehouse

REPORT_SCHEMA = (
    "mart_name string, layer string, source_table string, loaded_rows bigint, failed_source_checks bigint,"
    " failed_staging_checks bigint, published boolean"
)


def run_daily(
    warehouse: Warehouse,
    landing_dir: str,
    run_date: date,
    answers_dir: str | None = None,
    renamed: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Run the daily pipeline and return one row per mart with its publish status and failed check counts.

    ``landing_dir`` contains the daily CSV exports and, optionally, a seed ``exchange_rates.csv``. The
    ``rate_payloads`` table is read from ``answers_dir``, which defaults to ``landing_dir``. List exports whose
    file names differ from their table names in ``renamed``, as ``<table>=<file>``. If ``strict``, an API
    response without the target currency fails the run.

    Transformations run only if every load succeeds. Each step overwrites whole tables, so a failed run
    is safe to retry.
    """
    spark = warehouse.spark
    rates_task = partial(
        _refresh_rates,
        warehouse,
        landing_dir,
        answers_dir or landing_dir,
        run_date,
        strict,
    )
    run_concurrently(
        spark,
        [
            rates_task,
            partial(load_files, warehouse, landing_dir, [*DAILY_FILES, *renamed]),
        ],
    )
    load_metrics = {
        table: warehouse.table(Layer.RAW, table).versions.current().facts
        for table in STAGING_VIEWS
    }
    null_counts = {
        ColumnRef(table, name): count
        for table in load_metrics
        for name, count in get_null_counts(table, load_metrics[table]).items()
    }
    build = build_models(warehouse, warehouse.location(Layer.RAW), null_counts)

    source_failures = build.failed_checks(Stage.SOURCE)
    staging_failures = build.failed_checks(Stage.STAGING)
    report_rows = []
    for mart in MARTS:
        table = mart.source_table
        row_count = load_metrics[table]["row_count"]
        staging_failure_count = (
            None if source_failures[table] else staging_failures[table]
        )
        report_rows.append(
            (
                mart.name,
                mart.layer,
                table,
                row_count,
                source_failures[table],
                staging_failure_count,
                build.allows(mart),
            )
        )
    return warehouse.report("daily_run", report_rows, REPORT_SCHEMA)


def _refresh_rates(
    warehouse: Warehouse,
    landing_dir: str,
    answers_dir: str,
    run_date: date,
    strict: bool,
) -> None:
    spark = warehouse.spark
    path = f"{landing_dir}/{HISTORY_FILE}"
    seed_df = (
        read_csv(spark, path, SCHEMAS["exchange_rates"])
        if HadoopFileSystem(spark, path).exists(path)
        else None
    )
    payloads_df = read_table(spark, answers_dir, "rate_payloads")
    refresh_raw_rates(
        RateHistory(warehouse, opening=seed_df, strict=strict),
        payloads_df,
        get_refresh_window(run_date),
    )
