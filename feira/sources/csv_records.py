"""Find record boundaries in CSV files of any size, including files with multiline quoted fields.

Spark splits files on line boundaries, not record boundaries. A line ends inside a quoted field if and only if the
cumulative quote count is odd, so a first pass counts the quotes in each split to determine its starting state.
If no line ends inside quotes, each line is a record and no shuffle is needed. Otherwise the lines are shuffled
once, to the split in which their record starts.
"""

import re
from urllib.parse import unquote

import pyarrow as pa
from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from feira.functions.columns import alias_columns
from feira.operators.ranking import POSITION_BITS
from feira.sources.schemas import LINE_NO

_OPEN_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_OPEN_QUOTED_FIELD_PATTERN}"|[^",\r]*+)'
# Matches a line that starts outside quotes. Only its last field may have an unclosed quote.
_LINE_PATTERN = (
    rf"\A(?:{_FIELD_PATTERN},)*+(?:{_FIELD_PATTERN}\r?|{_OPEN_QUOTED_FIELD_PATTERN})\z"
)
_MALFORMED_LINE_MESSAGE = "A quote or a CR is out of place in "

_SPLIT_KEY = ["path", "offset"]
_MIN_PARTITIONS_CONFIG_KEY = "spark.sql.files.minPartitionNum"

# Spark treats a path as a glob pattern unless these are escaped.
_GLOB_METACHARACTERS = re.compile(r"[\\*?\[\]{}]")


def read_records(spark: SparkSession, path: str, headers: bool = False) -> DataFrame:
    """Return the ``text`` of every data record, or of every header if ``headers`` is set. Blank lines are skipped.

    ``line_no`` increases within each file and across files in filename order, with gaps only between splits.
    A misplaced or unclosed quote, or a bare CR, fails the read.
    """
    lines = _read_lines(spark, path)
    split_stats = _count_quotes(lines)
    lines = lines.join(
        F.broadcast(_describe_splits(spark.createDataFrame(split_stats))),
        _SPLIT_KEY,
        "left",
    )
    files_changed_error = F.raise_error(
        f"The files in {path} changed while they were read."
    )
    split_id = F.when(
        F.col("place").between(F.col("first"), F.col("last")), F.col("split")
    ).otherwise(files_changed_error)
    is_header = (F.col("offset") == 0) & (F.col("place") == F.col("first"))
    lines = lines.withColumns(
        {"split": split_id, "is_header": F.coalesce(is_header, files_changed_error)}
    )

    text = F.col("text")
    record_filter = (F.col("is_header") == headers) & ~text.isin("", "\r")
    is_multiline = split_stats["odd_lines"].to_numpy().any()
    records = (
        _assemble_records(lines, record_filter)
        if is_multiline
        else lines.filter(F.when(_validate_line(F.lit(False)), record_filter))
    )
    text_without_cr = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    line_no = (
        F.shiftleft("split", POSITION_BITS)
        + F.monotonically_increasing_id() % 2**POSITION_BITS
        + 1
    )
    return records.select(line_no.alias(LINE_NO), text_without_cr.alias("text"))


def read_first_header(spark: SparkSession, path: str) -> str | None:
    """Return the text of the first header, avoiding a full scan if it is a single well-formed line."""
    line = _read_first_line(spark, path)
    if line and line.is_record:
        return line.text.removesuffix("\r")
    header = read_records(spark, path, headers=True).orderBy(LINE_NO).first()
    return header.text if header else None


def _read_first_line(spark: SparkSession, path: str) -> Row | None:
    """Return the first non-empty file's first line as ``text``, with ``is_record`` set if it is a complete record."""
    text = F.col("text")
    is_record = text.rlike(_LINE_PATTERN) & ~F.col("is_odd") & ~text.isin("", "\r")
    for file in sorted(map(unquote, spark.read.text(path).inputFiles())):
        lines = _read_lines(spark, _GLOB_METACHARACTERS.sub(r"\\\g<0>", file))
        if line := lines.select(text, is_record.alias("is_record")).first():
            return line
    return None


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    # Pin this setting: its default varies with the executor count, so two scans could get different split boundaries.
    spark.conf.set(
        _MIN_PARTITIONS_CONFIG_KEY,
        spark.conf.get(_MIN_PARTITIONS_CONFIG_KEY, None)
        or spark.sparkContext.defaultParallelism,
    )
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    return spark.read.text(path, lineSep="\n").select(
        *alias_columns(
            path="_metadata.file_path",
            offset="_metadata.file_block_start",
            place=F.monotonically_increasing_id(),
        ),
        *alias_columns(is_odd=quote_count % 2 == 1, text="value"),
    )


def _count_quotes(lines: DataFrame) -> pa.Table:
    """Return each split's row ID range and number of lines with an odd quote count. Raise on an unclosed quote."""
    splits = lines.groupBy(*_SPLIT_KEY).agg(
        *alias_columns(
            first=F.min("place"), last=F.max("place"), odd_lines=F.count_if("is_odd")
        ),
        F.min(F.when(F.col("is_odd"), F.col("place"))).alias("first_odd"),
    )
    # Safe to collect: one row per split is no more than the driver already holds to schedule the scan.
    split_stats = splits.toArrow()
    file_stats = (
        split_stats.group_by("path").aggregate([("odd_lines", "sum")]).to_pylist()
    )
    if unclosed_quote_paths := [
        file["path"] for file in file_stats if file["odd_lines_sum"] % 2
    ]:
        raise SparkRuntimeException(
            _MALFORMED_LINE_MESSAGE + min(unclosed_quote_paths, key=unquote)
        )
    return split_stats


def _describe_splits(split_stats: DataFrame) -> DataFrame:
    """Number the splits. If a split ``starts_inside`` a quoted field, ``opener`` is the split that opened it."""
    # With a single partition the windows need no shuffle and run in the job that builds the broadcast.
    splits = split_stats.coalesce(1)
    # Decode the paths first, because percent-encoding changes their sort order.
    split_window = Window.orderBy(
        F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))), "offset"
    )
    running_odd_lines = F.sum("odd_lines").over(split_window)
    split_id = F.row_number().over(split_window).cast("long") - 1
    last_split_with_odd_lines = F.max(F.when(F.col("odd_lines") > 0, F.col("split")))
    return splits.withColumns(
        {
            "split": split_id,
            "starts_inside": (running_odd_lines - F.col("odd_lines")) % 2 == 1,
        }
    ).withColumn(
        "opener",
        last_split_with_odd_lines.over(
            split_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )


def _assemble_records(lines: DataFrame, record_filter: Column) -> DataFrame:
    """Assemble, in order, the records whose first line matches ``record_filter``. Excluded lines are validated too.

    A window collects each record's lines, because aggregating into lists would need two extra sorts of all lines.
    """
    continues_previous_split = F.col("starts_inside") & (
        F.col("place") <= F.coalesce("first_odd", "last")
    )
    split_id = F.when(continues_previous_split, F.col("opener")).otherwise(
        F.col("split")
    )
    line_id = F.shiftleft("split", POSITION_BITS) + (F.col("place") - F.col("first"))
    # The path is only needed for errors, so shuffle it only on the first line that stays in each split.
    first_retained_id = F.when(
        F.col("starts_inside"), F.col("first_odd") + 1
    ).otherwise(F.col("first"))
    lines = lines.withColumns(
        {
            "line": line_id,
            "split": split_id,
            "path": F.when(F.col("place") == first_retained_id, lines.path),
        }
    )

    running_window = (
        Window.partitionBy("split")
        .orderBy("line")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    open_quotes = (
        F.count_if("is_odd").over(running_window) - F.col("is_odd").cast("int")
    ) % 2
    is_continuation = F.col("open_quotes") == 1
    # Only the first line (0) has the continuation lines (1) in its frame, so a long record isn't copied to every line.
    continuation_window = (
        Window.partitionBy("split", "record").orderBy("open_quotes").rangeBetween(1, 1)
    )
    continuation_lines = F.collect_list(
        F.when(is_continuation, F.struct("line", "text"))
    ).over(continuation_window)
    return (
        lines.withColumns(
            {"open_quotes": open_quotes, "path": F.first("path").over(running_window)}
        )
        .filter(_validate_line(is_continuation))
        .withColumn("record", F.count_if(~is_continuation).over(running_window))
        .filter(is_continuation | record_filter)
        .withColumns(
            {
                "first_line": F.when(~is_continuation, F.col("text")),
                "further_lines": continuation_lines,
            }
        )
        .filter(~is_continuation)
        .withColumn(
            "text",
            F.concat_ws("\n", "first_line", F.sort_array("further_lines")["text"]),
        )
        .sortWithinPartitions("split", "record")
    )


def _validate_line(is_continuation: Column) -> Column:
    """Return a condition that is true for a well-formed line and raises an error otherwise."""
    line = F.when(is_continuation, F.concat(F.lit('"'), "text")).otherwise(
        F.col("text")
    )
    return F.when(line.rlike(_LINE_PATTERN), True).otherwise(_raise_malformed_line())


def _raise_malformed_line() -> Column:
    return F.raise_error(F.concat(F.lit(_MALFORMED_LINE_MESSAGE), "path"))
