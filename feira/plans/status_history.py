"""Order status history, maintained as a type 2 slowly changing dimension (SCD2) from daily full exports."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feira.functions.columns import alias_columns
from feira.functions.times import as_instant
from feira.operators.merging import union_all
from feira.sources.schemas import LINE_NO
from feira.sources.tables import read_table
from feira.storage.frames import create_local_df
from feira.storage.warehouse import Layer, Warehouse


def order_status_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge the exports in ``order_exports`` into the order status history and return the updated table.

    Each row covers consecutive exports in which an order has the same status. ``valid_to`` is the timestamp of the
    export in which the status 'changed' or the order was 'removed'. Already processed exports are not required, and
    are ignored if present. An unprocessed export older than the latest processed one fails the job.
    """
    table = (warehouse or Warehouse.trial(spark)).table(
        Layer.MARTS, "order_status_history"
    )
    previous_version = table.versions.current()
    exports_df = read_table(spark, data_dir, "order_exports").withColumn(
        "export", F.unix_micros(as_instant("exported_at"))
    )
    # With about one export a day, the timestamps are few enough to collect, store as table metadata and broadcast.
    processed_exports = previous_version.facts["exports"] if previous_version else []
    new_exports = sorted(
        {row.export for row in exports_df.select("export").distinct().collect()}
        - set(processed_exports)
    )
    if previous_version and not new_exports:
        table.register(previous_version)
        return table.read(previous_version)
    if processed_exports and new_exports[0] < processed_exports[-1]:
        raise ValueError(
            "An export is older than the newest in the history, which would have to be built anew."
        )

    snapshots_df = exports_df.filter(F.col("export").isin(new_exports)).groupBy(
        "order_id", "export"
    )
    snapshots_df = snapshots_df.agg(
        F.max_by("order_status", LINE_NO).alias("order_status")
    )
    snapshots_df = snapshots_df.withColumns(
        {"version": F.lit(1).cast("bigint"), "valid_from": F.timestamp_micros("export")}
    )
    closed_dfs = []
    if processed_exports:
        existing_df = table.read(previous_version)
        closed_dfs = [existing_df.filter("NOT is_current")]
        current_df = existing_df.filter("is_current").withColumn(
            "export", F.lit(processed_exports[-1])
        )
        # An order that reappears after removal continues from its last version number.
        removed_df = (
            existing_df.filter("closed_by = 'removed'")
            .groupBy("order_id")
            .agg((F.max("version") + 1).alias("version"))
        )
        snapshots_df = (
            snapshots_df.drop("version")
            .join(removed_df, "order_id", "left")
            .fillna({"version": 1})
        )
        snapshots_df = snapshots_df.union(current_df.select(*snapshots_df.columns))
    next_exports_df = create_local_df(
        spark,
        pairwise([*processed_exports[-1:], *new_exports, None]),
        "export bigint, next_export bigint",
    )
    history_df = union_all(
        [
            _group_status_runs(
                snapshots_df.join(F.broadcast(next_exports_df), "export")
            ),
            *closed_dfs,
        ]
    )
    return table.read(
        table.replace(
            history_df,
            exports=F.lit(processed_exports + new_exports).cast("array<bigint>"),
        )
    )


def _group_status_runs(snapshots_df: DataFrame) -> DataFrame:
    """Collapse an order's consecutive snapshots with the same status into one SCD2 row.

    Each order's window holds one row per export, even if the export contains duplicates of the order.
    """
    order_window = Window.partitionBy("order_id").orderBy("export")
    is_consecutive = F.lag("next_export").over(order_window).eqNullSafe(F.col("export"))
    is_same_run = is_consecutive & F.lag("order_status").over(order_window).eqNullSafe(
        F.col("order_status")
    )
    is_current = F.col("last.next_export").isNull()
    return (
        snapshots_df.withColumns(
            {
                "opens": ~is_same_run,
                "stays": F.lead("export").over(order_window) == F.col("next_export"),
            }
        )
        .withColumn(
            "version",
            F.first("version").over(order_window)
            - 1
            + F.count_if("opens").over(order_window),
        )
        .groupBy("order_id", "version", "order_status")
        .agg(
            *alias_columns(
                valid_from=F.min("valid_from"),
                last=F.max(F.struct("export", "next_export", "stays")),
            )
        )
        .withColumns(
            {
                "valid_to": F.timestamp_micros("last.next_export"),
                "is_current": is_current,
                "closed_by": F.when(F.col("last.stays"), "changed").when(
                    ~is_current, "removed"
                ),
            }
        )
        .drop("last")
    )
