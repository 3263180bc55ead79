"""Infer column types for CSV sources with no declared schema by scanning all of their values."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.functions.times import parse_date, parsed_time
from feira.session import run_concurrently
from feira.sources.csv_files import read_csv, read_header
from feira.sources.loading import table_name
from feira.storage.warehouse import Layer, Warehouse

REPORT_SCHEMA = (
    "table_name string, column_name string, value_count bigint, detected_type string, nearest_type string,"
    " misfit_count bigint"
)

# A leading zero indicates a code, such as a zip prefix, and would be lost in a numeric cast.
_INTEGER_PATTERN = "-?(?:0|[1-9][0-9]*+)"


def infer_types(
    warehouse: Warehouse, landing_dir: str, files: Iterable[str]
) -> DataFrame:
    """Report the narrowest type that matches all values of each column, and save it for :func:`get_inferred_schema`.

    ``nearest_type`` is the type that matches the most values, provided it matches over half, and ``misfit_count`` is
    the number of values that don't match it. Null and empty fields are ignored.
    """
    steps = (
        partial(_infer_file_types, warehouse, f"{landing_dir}/{file}", table_name(file))
        for file in files
    )
    report_rows = [
        row
        for file_rows in run_concurrently(warehouse.spark, steps)
        for row in file_rows
    ]
    return warehouse.report("detected_types", report_rows, REPORT_SCHEMA)


def get_inferred_schema(warehouse: Warehouse, table: str) -> dict[str, str]:
    """Return a table's latest inferred schema as the name-to-type mapping that ``read_csv`` expects."""
    version = warehouse.folder(Layer.FILES, f"{table}.schema").current()
    if version is None:
        raise FileNotFoundError(f"No schema has been detected for {table}.")
    return version.facts["types"]


def _match_types(text: Column) -> dict[str, Column]:
    """Return a match condition for each candidate type, narrowest first."""
    return {
        "bigint": F.when(
            text.rlike(rf"\A{_INTEGER_PATTERN}\z"), text.try_cast("bigint")
        ).isNotNull(),
        "double": text.rlike(
            rf"\A{_INTEGER_PATTERN}(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"
        ),
        "date": parse_date(text).isNotNull(),
        "timestamp": parsed_time(text).isNotNull(),
    }


def _infer_file_types(warehouse: Warehouse, path: str, table: str) -> list[tuple]:
    column_names = read_header(warehouse.spark, path)
    df = read_csv(
        warehouse.spark,
        path,
        {f"field_{index}": "string" for index in range(len(column_names))},
    )

    def count_type_matches(text: Column) -> Column:
        conditions = _match_types(text) | {"string": text != ""}
        return F.struct(
            *(
                F.count_if(condition).alias(dtype)
                for dtype, condition in conditions.items()
            )
        )

    report_rows, column_types = [], {}
    for name, counts_row in zip(
        column_names,
        df.agg(*map(count_type_matches, map(F.col, df.columns))).first(),
        strict=True,
    ):
        match_counts = counts_row.asDict()
        value_count = match_counts.pop("string")
        best_type = max(match_counts, key=match_counts.get)
        best_type, mismatch_count = (
            (best_type, value_count - match_counts[best_type])
            if 2 * match_counts[best_type] > value_count
            else ("string", 0)
        )
        inferred_type = "string" if mismatch_count else best_type
        column_types[name] = (
            "timestamp_ntz" if inferred_type == "timestamp" else inferred_type
        )
        report_rows.append(
            (table, name, value_count, inferred_type, best_type, mismatch_count)
        )
    folder = warehouse.folder(Layer.FILES, f"{table}.schema")
    folder.publish(folder.current(), [], {"types": column_types})
    return report_rows
