"""Ranking and row numbering without shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feira.functions.columns import ColumnLike, alias_columns
from feira.operators.joins import lookup_join
from feira.storage.frames import materialize

# Number of low bits that monotonically_increasing_id uses for the row position within a partition.
POSITION_BITS = 33


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    limit: int,
    rank: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, ranked from 1.

    For limits of up to 1,000, Spark also applies the row number filter before the shuffle, so each
    task shuffles only its local top rows per group.
    """
    ranked_df = df.withColumn(
        rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(F.col(rank) <= limit)


def most_frequent(count_col: str, *value_cols: str) -> Column:
    """Aggregate to a struct of the ``value_cols`` with the highest ``count_col``, breaking ties by smallest value."""
    return F.min(F.struct(F.negative(count_col), *value_cols))


def renumber_without_gaps(
    df: DataFrame, column: str, block_id: Column | None = None
) -> DataFrame:
    """Renumber ``column`` consecutively from 1, in block order, without shuffling the input rows.

    A block is a file, file split or partition within which the numbers are already consecutive. Its ID
    defaults to the high bits of the column. The window and the broadcast hold one row per block,
    which is no more than Spark already tracks to schedule the scan.
    """
    df = df.withColumn(
        "_block", F.shiftright(column, POSITION_BITS) if block_id is None else block_id
    )
    offsets_df = (
        df.groupBy("_block")
        .agg(*alias_columns(size=F.count("*"), last=F.max(column)))
        .select(
            "_block",
            (F.sum("size").over(Window.orderBy("_block")) - F.col("last")).alias(
                "_shift"
            ),
        )
    )
    renumbered_df = df.join(F.broadcast(offsets_df), "_block").withColumn(
        column, F.col(column) + F.col("_shift")
    )
    return renumbered_df.drop("_block", "_shift")


def number_rows(
    df: DataFrame, order: Sequence[ColumnLike], output_col: str
) -> DataFrame:
    """Add a global, 1-based row number by ``order``, using a range-partitioned sort."""
    sorted_df, _ = materialize(
        df.orderBy(*order).withColumn(output_col, F.monotonically_increasing_id())
    )
    return renumber_without_gaps(sorted_df, output_col)


def count_below(
    df: DataFrame, keys: Sequence[str], value_col: str, span: int = 1000
) -> DataFrame:
    """For each distinct value in a group, count the group's rows with a smaller value as ``rows_below``.

    Values must be integers or decimals. The running total is computed in two levels:
    within blocks of width ``span``, and then across blocks.
    """

    def count_preceding(order_col: str, *partition_cols: str) -> Column:
        return F.sum("_rows").over(
            Window.partitionBy(*keys, *partition_cols).orderBy(order_col)
        ) - F.col("_rows")

    counts_df = df.groupBy(*keys, value_col).agg(F.count("*").alias("_rows"))
    counts_df = counts_df.withColumn("_block", F.floor(F.col(value_col) / span))
    blocks_df = counts_df.groupBy(*keys, "_block").agg(F.sum("_rows").alias("_rows"))
    blocks_df = blocks_df.select(
        *keys, "_block", count_preceding("_block").alias("_before")
    )
    return lookup_join(
        counts_df, blocks_df, [*keys, "_block"], match_nulls=True
    ).select(
        *keys,
        value_col,
        (F.col("_before") + count_preceding(value_col, "_block")).alias("rows_below")
    )
