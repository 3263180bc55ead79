"""Utilities for position spans within a text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feira.functions.columns import alias_columns


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each text's overlapping or adjacent ``[start, end)`` intervals into a sorted ``spans`` array.

    Rows are deduplicated before the window, so its partition size does not grow with the number of copies of a text.
    """
    window = Window.partitionBy(*keys).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        spans.select(*keys, "start", "end")
        .distinct()
        .withColumn("after_gap", F.col("start") > previous_max_end)
    )
    runs = spans.withColumn("run", F.count_if("after_gap").over(window)).groupBy(
        *keys, "run"
    )
    runs = runs.agg(
        F.struct(*alias_columns(start=F.min("start"), end=F.max("end"))).alias("span")
    )
    return runs.groupBy(*keys).agg(F.sort_array(F.collect_list("span")).alias("spans"))
