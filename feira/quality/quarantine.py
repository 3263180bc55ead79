"""Quarantine invalid rows with their failure reasons so that a few bad records do not block an entire mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.columns import all_not_null, first_match
from feira.functions.text import null_if_empty
from feira.functions.times import parsed_time
from feira.models.entities import LINE_KEY
from feira.operators.joins import lookup_join
from feira.operators.merging import union_all
from feira.quality.checks import find_failing_values
from feira.quality.reports import read_relations
from feira.quality.rules import ACCEPTED_VALUES, RELATIONSHIPS
from feira.storage.frames import materialize
from feira.storage.warehouse import Layer, Warehouse

PASSED = "accepted"

ORDER_ITEM_RELATIONSHIPS = [
    check for check in RELATIONSHIPS if check.table == "order_items"
]


def validate_order_items(order_items: DataFrame, orphan_keys: DataFrame) -> DataFrame:
    """Add each row's failure ``reasons`` (null if valid). ``orphan_keys`` holds ``(column_name, value)`` pairs."""
    flagged, failure_conditions = order_items, {}
    for parent in ("order", "product", "seller"):
        join_key = f"{parent}_id"
        flag_column = f"unknown_{parent}"
        unknown_keys = orphan_keys.filter(F.col("column_name") == join_key).select(
            F.col("value").alias(join_key), F.lit(True).alias(flag_column)
        )
        flagged = lookup_join(flagged, unknown_keys, join_key)
        failure_conditions[f"bad_{parent}"] = F.isnull(join_key) | F.isnotnull(
            flag_column
        )
    failure_conditions |= {
        "bad_deadline": F.isnull(parsed_time("shipping_limit_date")),
        "no_price": F.isnull("price"),
        "no_freight": F.isnull("freight_value"),
    }
    reasons = F.concat_ws(
        ",",
        *(F.when(condition, name) for name, condition in failure_conditions.items()),
    )
    return flagged.select(*order_items.columns, null_if_empty(reasons).alias("reasons"))


def validate_payments(payments: DataFrame, order_ids: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with each payment's first failed rule, or 'accepted'. ``order_ids`` must be unique."""
    failure_conditions = {
        "missing_value": ~all_not_null(*payments.columns),
        "unknown_type": ~F.col("payment_type").isin(*ACCEPTED_VALUES["payment_type"]),
        "unknown_order": F.isnull("has_order"),
    }
    flagged = lookup_join(
        payments,
        order_ids.select("order_id", F.lit(True).alias("has_order")),
        "order_id",
    )
    return flagged.select(
        *payments.columns,
        first_match(failure_conditions, otherwise=PASSED).alias("verdict"),
    )


def order_items_quarantine(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Split order items into ``raw.order_items_clean`` and a quarantine table, and return each item's outcome.

    Items are joined to the orphan keys rather than to the three parent tables. As long as there are
    few orphan keys, full rows are shuffled only for deduplication.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    relations = read_relations(spark, data_dir, ORDER_ITEM_RELATIONSHIPS)
    order_items = relations["order_items"]
    orphan_keys, _ = materialize(
        find_failing_values(ORDER_ITEM_RELATIONSHIPS, relations).select(
            "column_name", "value"
        )
    )

    invalid_items = validate_order_items(order_items, orphan_keys).filter(
        F.isnotnull("reasons")
    )
    quarantined = warehouse.publish(
        Layer.QUARANTINE, "order_items", _deduplicate_with_counts(invalid_items)
    )
    valid_items = lookup_join(
        order_items, quarantined.select(LINE_KEY), LINE_KEY, "anti"
    )
    clean = warehouse.publish(
        Layer.RAW, "order_items_clean", _deduplicate_with_counts(valid_items)
    )
    return union_all([quarantined, clean]).select(
        *LINE_KEY, "copies", "reasons", F.isnull("reasons").alias("accepted")
    )


def _deduplicate_with_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(df.columns).agg(F.count("*").alias("copies"))
