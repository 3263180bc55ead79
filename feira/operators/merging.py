"""Union, deduplication and upsert operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.functions.columns import first_match, alias_columns

KEPT = "kept"
INSERTED = "inserted"
UPDATED = "updated"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def deduplicate_keep_last(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return the last row per key by ``order``, plus the aggregates ``aggs`` over all rows of that key.

    Null keys form one group, and nulls in ``order`` sort first. Uses an aggregation rather than
    a window so that hot keys are partially aggregated before the shuffle.
    """
    other_cols = [
        column for column in df.columns if column not in keys and column not in order
    ]
    # Structs compare field by field, so the max struct also holds the last row's other columns.
    latest_df = df.groupBy(*keys).agg(
        *alias_columns(_winner=F.max(F.struct(*order, *other_cols)), **aggs)
    )
    return latest_df.select(
        *(column if column in keys else f"_winner.{column}" for column in df.columns),
        *aggs,
    )


def upsert(
    existing_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggs: Column,
) -> DataFrame:
    """Merge a batch into existing rows, keeping one row per key. Batch rows take precedence, then the last by ``order``.

    Columns missing from either side are filled with null. ``action`` records whether the key was kept,
    inserted or updated. The aggregates in ``aggs`` can use ``in_batch`` to distinguish the two sides.
    """
    combined_df = union_all(
        [
            existing_df.withColumn("in_batch", F.lit(False)),
            batch_df.withColumn("in_batch", F.lit(True)),
        ]
    )
    action = first_match(
        {KEPT: ~F.bool_or("in_batch"), INSERTED: F.bool_and("in_batch")},
        otherwise=UPDATED,
    )
    return deduplicate_keep_last(
        combined_df, keys, ["in_batch", *order], **aggs, action=action
    ).drop("in_batch")
