"""Marketing contact lists. These contain plaintext PII and are written only to the restricted layer."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.defaults import INACTIVE_SINCE
from feira.functions.columns import alias_columns
from feira.functions.numbers import total
from feira.functions.text import trimmed, null_if_empty
from feira.functions.times import as_instant, time_literal
from feira.models.entities import PURCHASED_AT, ShopEntities, is_completed_sale
from feira.operators.joins import lookup_join
from feira.operators.merging import deduplicate_keep_last
from feira.sources.csv_files import export_csv
from feira.storage.warehouse import Layer, Warehouse

AUDIENCE_FILE = "winback_audience.csv"


def crm_golden_record(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish one golden record per email, taking each field from the most recent customer id with a non-empty value."""
    shop = ShopEntities(spark, data_dir)
    contact_fields = ("real_name", "phone_number", "home_address")
    customers = shop.people(
        *(null_if_empty(trimmed(field)).alias(field) for field in contact_fields)
    )
    # Null timestamps sort first, so customers without a purchase have the lowest priority.
    recency_key = F.struct("last_purchase", "customer_id")
    golden_records = (
        customers.join(shop.last_purchases(), "customer_id", "left")
        .groupBy("email")
        .agg(
            F.max(recency_key)["customer_id"].alias("latest_customer_id"),
            *(
                F.max_by(field, F.when(F.isnotnull(field), recency_key)).alias(field)
                for field in contact_fields
            ),
            *alias_columns(
                customer_count=F.count("*"),
                last_purchase_at=as_instant(F.max("last_purchase")),
            ),
        )
    )
    return (warehouse or Warehouse.trial(spark)).publish(
        Layer.RESTRICTED, "crm_golden_record", golden_records
    )


def crm_winback_audience(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    quiet_since: datetime = INACTIVE_SINCE,
    min_orders: int = 2,
) -> DataFrame:
    """Export repeat buyers with no delivered order since ``quiet_since``, using their latest name and phone number."""
    shop = ShopEntities(spark, data_dir)
    contact_fields = ("real_name", "phone_number")
    sales = shop.orders("customer_id", PURCHASED_AT, where=is_completed_sale())
    contacts = shop.people(*(trimmed(field).alias(field) for field in contact_fields))
    sales = lookup_join(
        sales.join(shop.paid_per_order(), "order_id", "left"),
        contacts,
        "customer_id",
        "inner",
    )
    buyers = deduplicate_keep_last(
        sales.drop("customer_id", "payment_count"),
        keys=["email"],
        order=[PURCHASED_AT, "order_id"],
        order_count=F.count("*"),
        total_paid=total("paid"),
    )
    is_lapsed_repeat_buyer = (F.col("order_count") >= min_orders) & (
        F.col(PURCHASED_AT) < time_literal(quiet_since)
    )
    audience = buyers.filter(is_lapsed_repeat_buyer).select(
        "email",
        *contact_fields,
        "order_count",
        as_instant(PURCHASED_AT).alias("last_purchase_at"),
        "total_paid",
    )
    exported, _ = export_csv(
        audience,
        (warehouse or Warehouse.trial(spark)).folder(Layer.RESTRICTED, AUDIENCE_FILE),
    )
    return exported
