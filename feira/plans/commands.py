"""CLI wrappers that expose the load, merge and streaming jobs with simple parameter types."""

from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from feira.defaults import PLACEHOLDER_EMAILS
from feira.plans.changes import report_changes
from feira.plans.daily import run_daily
from feira.plans.incremental import merge_reviews, refresh_order_months
from feira.privacy.erasure import erase_customers
from feira.privacy.pseudonyms import customers_keyed_pseudonyms
from feira.sources.detection import infer_types
from feira.sources.loading import DAILY_FILES, load_files, load_numbered_records
from feira.sources.tables import read_table
from feira.storage.warehouse import Layer, Warehouse
from feira.streaming import jobs
from feira.streaming.feeds import LandingZone


def daily_run(
    data_dir: str,
    warehouse: Warehouse,
    run_date: date,
    answers_dir: str | None = None,
    renamed: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Refresh exchange rates, load the CSV exports in the data directory, and publish the marts that pass validation.

    List exports whose file names differ from their table names in ``renamed``, as ``<table>=<file>``.
    """
    return run_daily(warehouse, data_dir, run_date, answers_dir, renamed, strict)


def load_exports(
    data_dir: str, warehouse: Warehouse, files: Sequence[str] = DAILY_FILES
) -> DataFrame:
    """Load CSV exports from the data directory into the raw layer and return a load report."""
    return load_files(warehouse, data_dir, files)


def load_records(
    data_dir: str, warehouse: Warehouse, table: str = "order_reviews"
) -> DataFrame:
    """Load one CSV export with record numbers, so data quality issues can be traced back to the file."""
    return load_numbered_records(warehouse, f"{data_dir}/{table}.csv", table)


def detect_csv_types(
    data_dir: str, warehouse: Warehouse, files: Sequence[str]
) -> DataFrame:
    """Infer the column types of CSV files in the data directory, and count the values that force a string type."""
    return infer_types(warehouse, data_dir, files)


def merge_review_batch(
    spark: SparkSession, data_dir: str, warehouse: Warehouse
) -> DataFrame:
    """Upsert the reviews in the data directory into the stored reviews, keeping the latest response."""
    return merge_reviews(warehouse, read_table(spark, data_dir, "order_reviews"))


def merge_order_batch(
    spark: SparkSession, data_dir: str, warehouse: Warehouse
) -> DataFrame:
    """Upsert the orders in the data directory into the monthly order mart, rewriting only the affected partitions."""
    return refresh_order_months(warehouse, read_table(spark, data_dir, "raw_orders"))


def table_changes(
    warehouse: Warehouse,
    table: str,
    keys: Sequence[str],
    layer: Layer = Layer.MARTS,
    against_prefix: str | None = None,
) -> DataFrame:
    """List the keys whose rows differ from the table's previous version, or from the same table under another prefix."""
    baseline = (
        warehouse.with_prefix(against_prefix).table(layer, table)
        if against_prefix
        else None
    )
    return report_changes(warehouse.table(layer, table), keys, baseline)


def superseded_folders(warehouse: Warehouse) -> DataFrame:
    """List the folders of old versions and incomplete writes, which a retention policy may remove while no job runs."""
    folders = [(layer, path) for layer in Layer for path in warehouse.superseded(layer)]
    return warehouse.report("superseded_folders", folders, "layer string, path string")


def keyed_pseudonyms(
    spark: SparkSession, data_dir: str, warehouse: Warehouse, secret_file: Path
) -> DataFrame:
    """Publish the stricter customer mart, with pseudonyms keyed by the secret in the given file."""
    return customers_keyed_pseudonyms(
        spark, data_dir, warehouse, secret_file.read_bytes().strip()
    )


def erase_requested(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse,
    placeholders: Sequence[str] = PLACEHOLDER_EMAILS,
) -> DataFrame:
    """Erase the contact data and review text of the customers in the data directory's ``erasure_requests``."""
    orders_df = read_table(spark, warehouse.location(Layer.RAW), "raw_orders")
    return erase_customers(
        warehouse,
        read_table(spark, data_dir, "erasure_requests"),
        orders_df,
        placeholders,
    )


def stream_rates(
    spark: SparkSession, data_dir: str, warehouse: Warehouse, arrivals: LandingZone
) -> DataFrame:
    """Upsert new exchange rate API responses into the rate history, which is seeded from the data directory."""
    return jobs.upsert_arriving_rates(
        warehouse, arrivals, read_table(spark, data_dir, "exchange_rates")
    )


def stream_customers(warehouse: Warehouse, arrivals: LandingZone) -> DataFrame:
    """Add incoming contact records to the analyst-facing and restricted customer tables."""
    return jobs.protect_arriving_customers(warehouse, arrivals)


def stream_order_counts(warehouse: Warehouse, arrivals: LandingZone) -> DataFrame:
    """Add incoming orders to the running counts per purchase day and status."""
    return jobs.count_arriving_orders(warehouse, arrivals)


def stream_payments(
    spark: SparkSession, data_dir: str, warehouse: Warehouse, arrivals: LandingZone
) -> DataFrame:
    """Validate incoming payments against the orders in the data directory, and accept or quarantine them."""
    return jobs.check_arriving_payments(
        warehouse, arrivals, read_table(spark, data_dir, "raw_orders")
    )


def stream_review_alerts(warehouse: Warehouse, arrivals: LandingZone) -> DataFrame:
    """Raise alerts for incoming low-score reviews of recent orders."""
    return jobs.alert_on_low_reviews(warehouse, arrivals)
