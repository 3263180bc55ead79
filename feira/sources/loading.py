"""Load CSV exports from the landing directory into the raw layer. Each load is a full refresh."""

from collections.abc import Iterable, Iterator
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.functions.numbers import zero_if_null
from feira.session import run_concurrently
from feira.sources.csv_files import read_csv, read_numbered_csv
from feira.sources.schemas import LINE_NO, SCHEMAS, get_file_columns
from feira.storage.frames import Facts
from feira.storage.versions import Version
from feira.storage.warehouse import Layer, Warehouse

# Exports that the shop delivers daily.
DAILY_FILES = (
    "customer_pii.csv",
    "geolocation.csv",
    "order_items.csv",
    "order_payments.csv",
    "order_reviews.csv",
    "raw_orders.csv",
    "products.csv",
    "sellers.csv",
    "category_translation.csv",
)

# A null in any of these columns fails the load.
REQUIRED_COLUMNS = {"customer_pii": ("customer_id",)}

REPORT_SCHEMA = "table_name string, column_name string, row_count bigint, null_count bigint, empty_count bigint, char_count bigint"


def table_name(file_name: str) -> str:
    return file_name.removesuffix(".csv").replace(".", "_")


def load_table(warehouse: Warehouse, path: str, table: str) -> Version:
    """Replace a raw table with a CSV dataset. An invalid record fails the load and leaves the table unchanged."""
    if table not in SCHEMAS:
        raise ValueError(
            f"No schema is declared for {table}, so {path} can't be loaded."
        )
    df = read_csv(warehouse.spark, path, SCHEMAS[table])
    for column in REQUIRED_COLUMNS.get(table, ()):
        df = df.withColumn(
            column, F.coalesce(column, F.raise_error(f"{table}.{column} is required."))
        )
    return warehouse.table(Layer.RAW, table).replace(df, **_build_column_metrics(table))


def load_files(
    warehouse: Warehouse, landing_dir: str, files: Iterable[str] = DAILY_FILES
) -> DataFrame:
    """Load each file into the table named after it and return a report of per-column metrics.

    Use ``<table>=<file>`` to set the target table explicitly. If several files map to one table, only
    the last is loaded. Metrics are collected during the write. A failed file doesn't block the
    others; its error is raised after they finish.
    """
    entries = (entry.rpartition("=") for entry in files)
    paths = {
        table or table_name(file): f"{landing_dir}/{file}" for table, _, file in entries
    }
    versions = run_concurrently(
        warehouse.spark,
        (partial(load_table, warehouse, paths[table], table) for table in paths),
    )
    table_versions = zip(paths, versions, strict=True)
    report_rows = [
        row
        for table, version in table_versions
        for row in _build_report_rows(table, version.facts)
    ]
    return warehouse.report("load_report", report_rows, REPORT_SCHEMA)


def load_numbered_records(warehouse: Warehouse, path: str, table: str) -> DataFrame:
    """Load a CSV dataset into ``<table>_records``, numbering the records from 1 across all files.

    ``record_no`` has no gaps, so a data quality issue can be traced to its record in the export.
    """
    df = read_numbered_csv(warehouse.spark, path, get_file_columns(table))
    return warehouse.publish(
        Layer.RAW, f"{table}_records", df.withColumnRenamed(LINE_NO, "record_no")
    )


def get_null_counts(table: str, metrics: Facts) -> dict[str, int]:
    """Return per-column null counts from a load's metrics. Versions not written by a load lack these metrics."""
    profiled_columns = (
        column for column in get_file_columns(table) if f"values_{column}" in metrics
    )
    return {
        column: metrics["row_count"] - metrics[f"values_{column}"]
        for column in profiled_columns
    }


def _build_column_metrics(table: str) -> dict[str, Column]:
    metrics = {}
    for column, dtype in get_file_columns(table).items():
        metrics[f"values_{column}"] = F.count(column)
        if dtype == "string":
            metrics[f"empties_{column}"] = F.count_if(F.col(column) == "")
            metrics[f"chars_{column}"] = zero_if_null(F.sum(F.char_length(column)))
    return metrics


def _build_report_rows(table: str, metrics: Facts) -> Iterator[tuple]:
    row_count = metrics["row_count"]
    for column, null_count in get_null_counts(table, metrics).items():
        yield table, column, row_count, null_count, metrics.get(
            f"empties_{column}"
        ), metrics.get(f"chars_{column}")
