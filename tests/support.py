"""Helpers for building small tables and comparing results."""

import csv
import hashlib
import inspect
import io
import math
import os
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from feira.quality.findings import time_cast_failures
from feira.quality.reports import source_checks, staging_checks
from feira.sources.schemas import SCHEMAS, get_file_columns
from feira.storage import catalog
from feira.storage.frames import to_ddl, create_local_df
from feira.storage.versions import VersionedFolder
from feira.storage.warehouse import Warehouse

# A failed Spark job raises one of these, depending on whether PySpark has an exception class for the error.
JOB_ERRORS = (PySparkException, Py4JJavaError)

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(12,2)": pa.decimal128(12, 2),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def get_sample_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_table(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write rows of a raw table to a single Parquet file. Missing columns default to null."""
    schema = pa.schema(
        [
            (name, ARROW_TYPES[data_type])
            for name, data_type in SCHEMAS[table_name].items()
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all raw tables as Parquet and return the folder path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, ()))
    return str(folder)


def write_exports(
    folder: Path, rate_payloads: Iterable[Mapping], **tables: Iterable[Mapping]
) -> str:
    """Populate a landing folder with exchange rate API responses as Parquet and the other tables as CSV."""
    write_table(folder / "rate_payloads.parquet", "rate_payloads", rate_payloads)
    for name, rows in tables.items():
        with (folder / f"{name}.csv").open("w", encoding="utf-8", newline="") as file:
            writer = csv.DictWriter(
                file, list(get_file_columns(name)), extrasaction="ignore"
            )
            writer.writeheader()
            writer.writerows(rows)
    return str(folder)


def create_raw_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with a raw table's schema. Missing columns default to null."""
    return create_local_df(
        spark,
        ([row.get(column) for column in SCHEMAS[table_name]] for row in rows),
        to_ddl(SCHEMAS[table_name]),
    )


def email_id(email: str) -> str:
    return hashlib.sha256(email.strip().lower().encode()).hexdigest()


def read_csv_text(folder: VersionedFolder) -> str:
    """Return the concatenated contents of a CSV dataset's published part files."""
    part_files = sorted(
        Path(folder.current_path().removeprefix("file:")).glob("part-*")
    )
    return "".join(part_file.read_bytes().decode() for part_file in part_files)


def get_last_run_record(warehouse: Warehouse, job_name: str) -> dict[str, str]:
    """Return the metrics from a job's latest run log entry."""
    records = [row for row in warehouse.run_log().collect() if row.job == job_name]
    return max(records, key=lambda row: row.recorded_at).measures


def get_table_tags(spark: SparkSession, table_name: str) -> str:
    return catalog.get_properties(spark, table_name)["tags"]


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def count_tasks_per_stage(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Run an action and return the number of completed tasks in each executed stage."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stage_infos = filter(None, map(tracker.getStageInfo, sorted(stage_ids)))
    return [stage.numCompletedTasks for stage in stage_infos if stage.numCompletedTasks]


def collect_dicts(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, converting timezone-aware timestamps to naive UTC."""

    def normalize_timestamp(value):
        if isinstance(value, datetime) and value.tzinfo:
            return value.astimezone(UTC).replace(tzinfo=None)
        return value

    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {name: normalize_timestamp(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def count_tuples(df: DataFrame) -> Counter[tuple]:
    """Count the occurrences of each row, keyed by its tuple of values."""
    return Counter(tuple(row.values()) for row in collect_dicts(df))


def run_duckdb_query(data_dir: str, query: str) -> list[dict]:
    """Run a query in DuckDB with the raw tables registered as views."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return collect_dicts(conn.sql(query).to_arrow_table())


def read_reference_sql(job: Callable) -> str:
    """Read a job's reference query from ``sql/<job name>.sql`` next to its module."""
    return (
        Path(inspect.getfile(job)).with_name("sql") / f"{job.__name__}.sql"
    ).read_text(encoding="utf-8")


def count_failed_checks_in_duckdb(data_dir: str) -> tuple[Counter[str], Counter[str]]:
    """Return per-table counts of failed source checks and failed staging checks, computed in DuckDB."""

    def count_failures(report: Callable) -> Counter[str]:
        return Counter(
            row["table_name"]
            for row in run_duckdb_query(data_dir, read_reference_sql(report))
            if not row["passed"]
        )

    unparsable_columns = {
        (row["table_name"], row["column_name"])
        for row in run_duckdb_query(data_dir, read_reference_sql(time_cast_failures))
    }
    return count_failures(source_checks), count_failures(staging_checks) + Counter(
        table_name for table_name, _ in unparsable_columns
    )


def assert_same_rows(actual: Sequence[dict], expected: Sequence[dict]) -> None:
    """Assert that columns and rows match, ignoring row order. Only doubles are compared with a tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        assert all(
            map(_same_value, actual_row.values(), expected_row.values())
        ), f"{actual_row} instead of {expected_row}"


def _same_value(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-11, abs_tol=1e-11) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return ours == theirs and isinstance(ours, bool) == isinstance(theirs, bool)


def _sort_key(row: dict) -> tuple:
    """Build a sort key with non-float values first, so rounding errors can't change which rows are compared."""
    exact_values = [value for value in row.values() if not isinstance(value, float)]
    formatted_values = [
        f"{Decimal(value):.9f}" if isinstance(value, int | Decimal) else repr(value)
        for value in exact_values
    ]
    return formatted_values, [
        repr(value) for value in row.values() if isinstance(value, float)
    ]
