"""Row-level diff between two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.functions.columns import first_match, alias_columns
from feira.operators.merging import union_all


def diff_rows(
    before_df: DataFrame, after_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per changed key, with the ``change`` type, ``changed_columns``, and removed and added row counts.

    Keys may be duplicated or null, and a column missing from one version is treated as null. Identical
    rows cancel out in an aggregation, which avoids a join that could fan out on duplicate keys.
    """
    combined_df = union_all(
        [
            before_df.withColumn("_sign", F.lit(-1)),
            after_df.withColumn("_sign", F.lit(1)),
        ]
    )
    value_cols = [
        column for column in combined_df.columns if column not in (*keys, "_sign")
    ]
    net_count = F.col("_net")
    diff_df = (
        combined_df.groupBy(*keys, *value_cols)
        .agg(F.sum("_sign").alias("_net"))
        .filter(net_count != 0)
    )

    removed_count = F.sum(F.greatest(-net_count, F.lit(0)))
    added_count = F.sum(F.greatest(net_count, F.lit(0)))
    # Wrap values in a struct so that min and max don't ignore nulls.
    changed_cols = (
        F.when(F.min(F.struct(column)) != F.max(F.struct(column)), column)
        for column in value_cols
    )
    return diff_df.groupBy(*keys).agg(
        *alias_columns(
            change=first_match(
                {"added": removed_count == 0, "removed": added_count == 0},
                otherwise="changed",
            ),
            changed_columns=F.when(
                (removed_count > 0) & (added_count > 0), F.concat_ws(",", *changed_cols)
            ),
            rows_removed=removed_count,
            rows_added=added_count,
        )
    )
