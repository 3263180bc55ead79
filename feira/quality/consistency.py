"""Consistency checks for order timestamps, payment totals and the two customer files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.columns import first_match, alias_columns
from feira.functions.numbers import MONEY_TYPE, as_money, zero_if_null, total
from feira.functions.text import folded, normalize_state
from feira.functions.times import SECOND, elapsed
from feira.models.entities import (
    APPROVED_AT,
    DELIVERED_AT,
    SHIPPED_AT,
    PURCHASED_AT,
    ShopEntities,
    is_delivered,
)

# Maps each rule name to (later, earlier) timestamp columns. The first must not precede the second.
TIMESTAMP_ORDER_RULES = {
    "approved_before_purchase": (APPROVED_AT, PURCHASED_AT),
    "carrier_before_approval": (SHIPPED_AT, APPROVED_AT),
    "delivered_before_carrier": (DELIVERED_AT, SHIPPED_AT),
    "delivered_before_purchase": (DELIVERED_AT, PURCHASED_AT),
}


def order_timeline_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose timestamps are out of sequence or contradict their status, one row per violated rule."""
    rules = [
        (
            F.lit(name),
            F.col(later_column) < F.col(earlier_column),
            elapsed(later_column, earlier_column, SECOND),
        )
        for name, (later_column, earlier_column) in TIMESTAMP_ORDER_RULES.items()
    ]
    rules += [
        (
            F.lit("delivered_without_date"),
            is_delivered() & F.isnull(DELIVERED_AT),
            F.lit(None),
        ),
        (
            F.lit("date_without_delivery"),
            ~is_delivered() & F.isnotnull(DELIVERED_AT),
            F.lit(None),
        ),
    ]
    rule_results = F.stack(
        F.lit(len(rules)), *(expr for rule in rules for expr in rule)
    )
    return (
        ShopEntities(spark, data_dir)
        .table("raw_orders")
        .select("order_id", rule_results.alias("rule_name", "broken", "gap_seconds"))
        .filter("broken")
        .drop("broken")
        .distinct()
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's line item charges with its total payments, to the cent."""
    shop = ShopEntities(spark, data_dir)
    order_items = shop.lines(
        (zero_if_null("price") + zero_if_null("freight_value")).alias("due")
    )
    charges = order_items.groupBy("order_id").agg(total("due").alias("charged"))
    payments = shop.paid_per_order().select("order_id", as_money("paid").alias("paid"))

    difference = (F.col("paid") - F.col("charged")).cast(MONEY_TYPE)
    status_conditions = {
        "no_items": F.isnull("charged"),
        "no_payments": F.isnull("paid"),
        "overpaid": difference > 0,
        "underpaid": difference < 0,
    }
    return charges.join(payments, "order_id", "full").withColumns(
        {
            "difference": difference,
            "verdict": first_match(status_conditions, otherwise="balanced"),
        }
    )


def customer_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who are missing from either customer file or whose location differs between the two."""
    shop = ShopEntities(spark, data_dir)
    customers = shop.table("raw_customers").select(
        "customer_id",
        *alias_columns(
            customer_city=folded("customer_city"),
            customer_state=normalize_state("customer_state"),
        ),
        F.lit(True).alias("in_customers"),
    )
    contacts = shop.table("customer_pii").select(
        "customer_id",
        *alias_columns(
            pii_city=folded("original_city"),
            pii_state=normalize_state("original_state"),
        ),
        F.lit(True).alias("in_pii"),
    )
    same_location = F.equal_null("customer_city", "pii_city") & F.equal_null(
        "customer_state", "pii_state"
    )
    mismatch_conditions = {
        "missing_in_pii": F.isnull("in_pii"),
        "missing_in_customers": F.isnull("in_customers"),
        "place_differs": ~same_location,
    }
    return (
        customers.join(contacts, "customer_id", "full")
        .withColumn("finding", first_match(mismatch_conditions))
        .filter(F.isnotnull("finding"))
        .select(
            "customer_id",
            "finding",
            "customer_city",
            "customer_state",
            "pii_city",
            "pii_state",
        )
    )
