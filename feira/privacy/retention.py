"""Apply the retention policy for customer contact data."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.defaults import AS_OF_DAY, PLACEHOLDER_EMAILS
from feira.functions.columns import alias_columns
from feira.functions.text import normalize_personal_email
from feira.functions.times import day_of
from feira.models import staging
from feira.models.entities import ShopEntities
from feira.operators.joins import lookup_join
from feira.storage.warehouse import CONTACT_COLUMNS, Layer, Warehouse


def crm_contact_retention(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date = AS_OF_DAY,
    days: int = 365,
    placeholders: Sequence[str] = PLACEHOLDER_EMAILS,
) -> DataFrame:
    """Publish the CRM mart with contact data nulled out for people with no order in the last ``days`` days.

    A recent order under any of a person's customer IDs retains the data for all of them, however many there
    are. Emails in ``placeholders`` do not link IDs. Erased rows keep their ID, city and state so they can
    still be joined to orders.
    """
    shop = ShopEntities(spark, data_dir)
    customers = staging.customer_pii(shop.table("customer_pii"))
    customer_activity = customers.join(shop.last_purchases(), "customer_id", "left")
    customer_activity = customer_activity.withColumn(
        "person", normalize_personal_email("email", placeholders)
    )
    person_activity = customer_activity.groupBy("person").agg(
        F.max("last_purchase").alias("last_of_person")
    )
    last_active = day_of(F.coalesce("last_of_person", "last_purchase"))
    is_active = F.coalesce(last_active >= as_of - timedelta(days), F.lit(False))
    result = (
        lookup_join(customer_activity, person_activity, "person")
        .select(
            *customers.columns,
            *alias_columns(last_active=last_active, erased=~is_active)
        )
        .withColumns(
            {
                column: F.when(~F.col("erased"), F.col(column))
                for column in CONTACT_COLUMNS
            }
        )
    )
    return (warehouse or Warehouse.trial(spark)).publish(
        Layer.RESTRICTED, "dim_customers_crm_retained", result
    )
