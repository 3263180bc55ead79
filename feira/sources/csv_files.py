"""Lossless CSV I/O that preserves quoted line breaks, padding, backslashes, and null versus empty string.

A CSV dataset is one file or a directory of part files, each with a header. Lines end with LF or CRLF.
"""

import csv
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.times import as_instant, as_utc_time
from feira.operators.ranking import POSITION_BITS, renumber_without_gaps
from feira.sources.csv_records import read_first_header, read_records
from feira.sources.schemas import LINE_NO
from feira.storage.files import HadoopFileSystem
from feira.storage.frames import (
    Facts,
    get_column_types,
    to_ddl,
    materialize,
    run_with_metrics,
)
from feira.storage.versions import VersionedFolder

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
LF, CRLF = "\n", "\r\n"

# Valid formats for each data type. Spark's casts alone would accept a bare year, trailing text or "0.2d".
_DATE_PATTERN = "[+-]?[0-9]{4,7}-[0-9]{2}-[0-9]{2}"
_TIMEZONE_PATTERN = "(?:Z| UTC|[+-][0-9]{2}:[0-9]{2})"
_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}(?:[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(?:\.[0-9]{{1,6}}0*)?{_TIMEZONE_PATTERN}?)?"
_TYPE_PATTERNS = {
    "boolean": "(?i)true|false",
    "int": "[+-]?[0-9]+",
    "bigint": "[+-]?[0-9]+",
    "double": r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN|[+-]?Infinity",
    "date": _DATE_PATTERN,
    "timestamp": _TIMESTAMP_PATTERN,
    "timestamp_ntz": _TIMESTAMP_PATTERN,
}

_CSV_OPTIONS = {
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    # With a null marker that never occurs in the data, only unquoted empty fields are null; "" stays an empty string.
    "nullValue": uuid.uuid4().hex,
    "emptyValue": "",
}


def read_csv(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read CSV by column position, skipping each file's header. A malformed record or value fails the read.

    If ``column_types`` includes ``line_no``, it is generated rather than read: it increases within each
    file and across files in filename order. Timestamps with an offset are converted to UTC.
    """
    schema = to_ddl({name: "string" for name in column_types if name != LINE_NO})
    records = read_records(spark, path).withColumn(
        "record", F.from_csv("text", schema, _CSV_OPTIONS)
    )
    return records.select(
        *(
            (
                name
                if name == LINE_NO
                else _parse_field(F.col("record")[name], name, dtype)
            )
            for name, dtype in column_types.items()
        )
    )


def read_numbered_csv(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read like :func:`read_csv`, with a consecutive 1-based ``line_no`` across the records of all files."""
    materialized_df, _ = materialize(
        read_csv(spark, path, {LINE_NO: "bigint", **column_types})
    )
    return renumber_without_gaps(materialized_df, LINE_NO)


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the first file's header."""
    header = read_first_header(spark, path)
    if header is None:
        raise ValueError(f"{path} has no header.")
    return next(csv.reader([header]))


def write_csv(
    df: DataFrame, path: str, byte_order_mark: bool = False, line_end: str = LF
) -> Facts:
    """Write UTF-8 part files to a new directory, preserving row order, and return the ``row_count`` metric.

    Strings are quoted, nulls are unquoted empty fields and ``timestamp`` values are in UTC. Spark's CSV
    writer can't quote strings without also quoting nulls, so lines are formatted here and written as text.
    """
    header = (
        (BYTE_ORDER_MARK if byte_order_mark else "") + ",".join(df.columns) + line_end
    )
    record = F.concat_ws(
        ",",
        *(
            F.coalesce(_format_field(name, dtype), F.lit(""))
            for name, dtype in df.dtypes
        ),
    )
    line = F.concat(
        F.when(_row_index_in_partition() == 0, header).otherwise(""), record
    )

    def write_lines(observed_df: DataFrame) -> None:
        observed_df.select(line).write.option("maxRecordsPerFile", 0).text(
            path, lineSep=line_end
        )

    metrics = run_with_metrics(df, write_lines)
    if not metrics["row_count"]:
        HadoopFileSystem(df.sparkSession, path).create(f"{path}/header.csv", header)
    return metrics


def export_csv(
    df: DataFrame, folder: VersionedFolder, byte_order_mark: bool = False
) -> tuple[DataFrame, int]:
    """Publish ``df`` as a new version of a CSV dataset. Return the data as read back, and its row count."""
    version = folder.replace(lambda path: write_csv(df, path, byte_order_mark))
    return (
        read_csv(df.sparkSession, folder.paths(version)[0], get_column_types(df)),
        version.facts["row_count"],
    )


def _parse_field(text: Column, name: str, dtype: str) -> Column:
    """Parse a field as ``dtype``. For non-string types "" is null, as quote-all exports use it for missing values."""
    if dtype == "string":
        return text.alias(name)
    value = text.try_cast(dtype)
    if dtype.startswith("timestamp"):
        utc_time = as_utc_time(text.try_cast("timestamp"))
        value = F.when(text.rlike(rf"{_TIMEZONE_PATTERN}\z"), utc_time).otherwise(
            text.try_cast("timestamp_ntz")
        )
        value = as_instant(value) if dtype == "timestamp" else value
    parse_error = F.raise_error(
        F.concat(F.lit(f"{name} holds a value that is no {dtype}: "), text)
    )
    return F.when(
        text != "",
        F.coalesce(
            F.when(text.rlike(rf"\A(?:{_get_type_pattern(dtype)})\z"), value),
            parse_error,
        ),
    ).alias(name)


def _get_type_pattern(dtype: str) -> str:
    if dtype.startswith("decimal"):
        scale = dtype.rstrip(")").rpartition(",")[2]
        return rf"[+-]?[0-9]++(?:\.[0-9]{{0,{scale}}}0*+)?"
    return _TYPE_PATTERNS[dtype]


def _format_field(column: str, dtype: str) -> Column:
    if dtype == "string":
        quote = F.lit('"')
        return F.concat(quote, F.replace(column, quote, F.lit('""')), quote)
    if dtype == "timestamp":
        return F.concat(as_utc_time(column).cast("string"), F.lit("Z"))
    return F.col(column).cast("string")


def _row_index_in_partition() -> Column:
    return F.monotonically_increasing_id() % 2**POSITION_BITS
