"""Joins that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.functions.columns import all_of, all_not_null


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed or often null, to a lookup table with unique keys.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small, and otherwise splits skewed
    partitions across tasks. Splitting requires that both sides come directly from a shuffle and that
    nothing downstream relies on the join's partitioning, which isn't true of a plain join adjacent to an
    aggregation on the same key. A null-safe condition partitions differently from any aggregation,
    so this join always meets both requirements.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not match_nulls:
        has_key = all_not_null(*keys)
        lookup_df = lookup_df.filter(has_key)
        if how in ("inner", "semi"):
            df = df.filter(has_key)
    key_aliases = {key: f"_their_{key}" for key in keys}
    join_condition = all_of(
        F.equal_null(key, alias) for key, alias in key_aliases.items()
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )
