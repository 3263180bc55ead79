"""Incremental upserts into large tables, for sources that deliver changes instead of full exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.functions.columns import alias_columns
from feira.functions.numbers import zero_if_null
from feira.functions.times import as_utc_time, day_of
from feira.models import staging
from feira.models.entities import DELIVERED_AT, PURCHASED_AT
from feira.operators.joins import lookup_join
from feira.operators.merging import INSERTED, KEPT, UPDATED, deduplicate_keep_last
from feira.sources.schemas import LINE_NO
from feira.storage.frames import materialize
from feira.storage.warehouse import Layer, Warehouse

REVIEW_KEY = ("review_id", "order_id")

PARTITION_COLUMN = "purchase_month"


def merge_reviews(warehouse: Warehouse, batch_df: DataFrame) -> DataFrame:
    """Upsert a batch into ``raw.current_reviews``, which holds the latest response per review and order.

    The first batch creates the table. Returns the merged rows with the ``action`` taken on each.
    The action is not stored, which keeps the merge idempotent.

    Stored keys are unique, so only the batch is deduplicated. Materializing it lets Spark determine its
    size and broadcast a small batch instead of shuffling the table.
    """
    table = warehouse.table(Layer.RAW, "current_reviews")
    previous_version = table.versions.current()
    existing_df = (
        table.read(previous_version) if previous_version else batch_df.limit(0)
    )
    latest_df = deduplicate_keep_last(
        batch_df, REVIEW_KEY, [LINE_NO], copies=F.count("*")
    )
    latest_df, metrics = materialize(
        latest_df, batch_rows=zero_if_null(F.sum("copies"))
    )
    batch_keys_df = latest_df.select(*REVIEW_KEY)
    unchanged_df = lookup_join(
        existing_df, batch_keys_df, REVIEW_KEY, "anti", match_nulls=True
    )
    version = table.replace(unchanged_df.unionByName(latest_df.drop("copies")))
    warehouse.record(
        "merge_reviews",
        stored_rows=previous_version.facts["row_count"] if previous_version else 0,
        batch_rows=metrics["batch_rows"],
        merged_rows=version.facts["row_count"],
    )

    updated_keys_df = lookup_join(
        existing_df.select(*REVIEW_KEY),
        batch_keys_df,
        REVIEW_KEY,
        "semi",
        match_nulls=True,
    )
    actions_df = lookup_join(
        batch_keys_df,
        updated_keys_df.withColumn("action", F.lit(UPDATED)),
        REVIEW_KEY,
        match_nulls=True,
    )
    actions_df, _ = materialize(actions_df.fillna({"action": INSERTED}))
    return lookup_join(
        table.read(version), actions_df, REVIEW_KEY, match_nulls=True
    ).fillna({"action": KEPT})


def refresh_order_months(warehouse: Warehouse, batch_df: DataFrame) -> DataFrame:
    """Upsert raw orders into ``marts.orders_by_month``, rewriting only the affected monthly partitions.

    A batch row replaces the existing row for its order, even if a corrected purchase time moves the
    order to another partition. The first batch creates the table. Returns the counts for every month.
    """
    table = warehouse.table(Layer.MARTS, "orders_by_month")
    month = F.coalesce(
        F.date_format(day_of(as_utc_time(PURCHASED_AT)), "yyyy-MM"),
        F.lit(staging.UNKNOWN),
    )
    merged_df = changes_df = staging.orders(batch_df.distinct()).withColumn(
        PARTITION_COLUMN, month
    )
    affected_months = set()
    if table.exists():
        # The number of distinct months is small, so they are safe to collect to the driver.
        changes_df, metrics = materialize(
            changes_df, months=F.collect_set(PARTITION_COLUMN)
        )
        existing_df = table.read()
        previous_partitions = (
            existing_df.join(changes_df, "order_id", "semi")
            .select(PARTITION_COLUMN)
            .distinct()
            .collect()
        )
        affected_months = {
            *metrics["months"],
            *(row[PARTITION_COLUMN] for row in previous_partitions),
        }
        merged_df = (
            existing_df.filter(F.col(PARTITION_COLUMN).isin(affected_months))
            .join(changes_df, "order_id", "anti")
            .unionByName(changes_df)
        )
    # Rebalancing keeps the file count per month low while still splitting a skewed month across tasks.
    version = table.replace_partitions(
        merged_df.hint("rebalance", PARTITION_COLUMN),
        PARTITION_COLUMN,
        emptied=affected_months,
    )

    counts = alias_columns(
        order_count=F.count("*"),
        delivered_count=F.count(DELIVERED_AT),
        batch_count=F.count("in_batch"),
    )
    return (
        table.read(version)
        .join(
            changes_df.select("order_id", F.lit(True).alias("in_batch")),
            "order_id",
            "left",
        )
        .groupBy(PARTITION_COLUMN)
        .agg(*counts)
        .withColumn(
            "rewritten",
            F.col(PARTITION_COLUMN).isin({*affected_months, *version.facts["written"]}),
        )
    )
