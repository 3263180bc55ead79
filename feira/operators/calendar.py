"""Gap filling for sparse daily counts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_missing_days(
    df: DataFrame,
    date_col: str,
    zeros: Sequence[str],
    keys: Sequence[str] = (),
    until: date | None = None,
) -> DataFrame:
    """Add rows for missing days between each group's first and last date, with 0 in the ``zeros`` columns.

    Groups that end before ``until`` are extended through that date. ``df`` must have one row per group
    and day, so the size of each window partition is bounded by the date range.
    """
    next_date = F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    ranges_df = df.withColumn(
        "_until",
        F.coalesce(F.date_sub(next_date, 1), F.greatest(date_col, F.lit(until))),
    )
    is_original = F.col("_day") == F.col(date_col)
    return ranges_df.withColumn(
        "_day", F.explode(F.sequence(date_col, "_until"))
    ).select(
        *keys,
        F.col("_day").alias(date_col),
        *(F.when(is_original, F.col(name)).otherwise(0).alias(name) for name in zeros)
    )
