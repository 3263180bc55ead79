"""Exact medians for groups of any size.

Spark's ``median`` holds all distinct values of a group in one task. Clamping values to bounds that contain
the median does not change it, so the bounds of each large group are narrowed using histograms, by a factor
of about 1,000 per pass, until few enough values remain between them.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feira.functions.columns import alias_columns
from feira.functions.numbers import is_finite
from feira.operators.joins import lookup_join
from feira.storage.frames import materialize

# Maximum number of distinct values per group that a single task receives.
MAX_VALUES = 1_000_000

NUM_BINS = 1024


def exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    median_cols: Mapping[str, str],
    max_values: int = MAX_VALUES,
    **aggs: Column,
) -> DataFrame:
    """Group by ``keys`` and compute exact medians, plus any additional aggregates in ``aggs``.

    ``median_cols`` maps output names to columns of finite doubles. Materialize ``df`` first, as it is scanned repeatedly.
    """
    clamped_df = df.withColumns(
        {name: F.col(value_col) for name, value_col in median_cols.items()}
    )
    if df.count() > max_values:
        for name, value_col in median_cols.items():
            bounds_df = _find_median_bounds(
                df.filter(F.isnotnull(value_col)), keys, value_col, max_values
            )
            clamped_df = lookup_join(clamped_df, bounds_df, keys, match_nulls=True)
            clamped_df = clamped_df.withColumn(name, _clamp_to_bounds(value_col)).drop(
                "_low", "_high", "_within"
            )
    return clamped_df.groupBy(*keys).agg(
        *(F.median(name).alias(name) for name in median_cols), *alias_columns(**aggs)
    )


def _find_median_bounds(
    df: DataFrame, keys: Sequence[str], value_col: str, max_values: int
) -> DataFrame:
    """Return ``_low`` and ``_high`` bounds on the median for each group that exceeds ``max_values``."""
    is_too_wide = (F.col("_within") > max_values) & (F.col("_low") < F.col("_high"))
    ranges_df = df.groupBy(*keys).agg(
        *alias_columns(
            _low=F.min(value_col), _high=F.max(value_col), _within=F.count("*")
        )
    )
    unbounded_count = F.count_if(
        is_too_wide & ~is_finite(F.col("_high") - F.col("_low"))
    )
    bounds_df, metrics = materialize(
        ranges_df,
        keep=is_too_wide,
        wide=F.count_if(is_too_wide),
        unbounded=unbounded_count,
    )
    if metrics["unbounded"]:
        raise ValueError(f"{value_col} holds values that are not finite.")
    while metrics["wide"]:
        joined_df = lookup_join(df, bounds_df, keys, "inner", match_nulls=True)
        bounds_df, metrics = materialize(
            _narrow_bounds(joined_df, keys, value_col), wide=F.count_if(is_too_wide)
        )
    return bounds_df


def _narrow_bounds(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    low = F.col("_low")
    high = F.col("_high")
    clamped = _clamp_to_bounds(value_col)
    is_within_bounds = (clamped > low) & (clamped < high)
    bins_df = df.groupBy(
        *keys, F.floor(F.try_divide(clamped - low, high - low) * NUM_BINS).alias("bin")
    ).agg(
        *alias_columns(
            size=F.count("*"),
            first=F.min(clamped),
            last=F.max(clamped),
            within=F.count_if(is_within_bounds),
        )
    )
    window = Window.partitionBy(*keys)
    cum_count = F.sum("size").over(window.orderBy("bin"))
    midpoint = F.sum("size").over(window) / 2
    median_bins_df = bins_df.withColumn(
        "is_middle", midpoint.between(cum_count - F.col("size"), cum_count)
    ).filter("is_middle")
    # The median lies either in one bin, or between the last value of one bin and the first of the next.
    bounds = F.max("first"), F.min("last")
    within_count = F.when(F.count("*") == 1, F.sum("within")).otherwise(0)
    return median_bins_df.groupBy(*keys).agg(
        *alias_columns(
            _low=F.least(*bounds), _high=F.greatest(*bounds), _within=within_count
        )
    )


def _clamp_to_bounds(value_col: str) -> Column:
    value = F.col(value_col)
    low = F.col("_low")
    high = F.col("_high")
    return F.when(value < low, low).when(value > high, high).otherwise(value)
