"""Audit the analyst-facing marts for residual PII. The reports contain counts and IDs, never contact data."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feira.functions.columns import any_of, alias_columns
from feira.functions.text import null_if_empty
from feira.models import staging
from feira.models.entities import COMMENT_COLUMNS, ShopEntities
from feira.models.lineage import MODELS
from feira.operators.joins import lookup_join
from feira.sources.tables import read_table
from feira.storage.warehouse import Layer, Warehouse

# The published address keeps everything after the first comma, so these components can leak.
ADDRESS_LEAK_PATTERNS = {
    "with_house_number": r"\A[0-9]+,",
    "with_zip": ", [0-9]{5}",
    "with_coordinates": r"\(Lat:",
}


def anonymized_leak_audit(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count the published addresses per state that still expose a house number, zip prefix or coordinates."""
    leaks_df = _build_anonymized_customers(spark, data_dir).select(
        F.upper("original_state").alias("customer_state"),
        *(
            F.col("city_state_zip").rlike(pattern).alias(leak_type)
            for leak_type, pattern in ADDRESS_LEAK_PATTERNS.items()
        ),
    )
    report_df = leaks_df.groupBy("customer_state").agg(
        F.count("*").alias("customer_count"),
        *(
            F.count_if(leak_type).alias(leak_type)
            for leak_type in ADDRESS_LEAK_PATTERNS
        ),
        F.count_if(any_of(map(F.col, ADDRESS_LEAK_PATTERNS))).alias("with_any"),
    )
    return (warehouse or Warehouse.trial(spark)).publish(
        Layer.AUDIT, "address_leaks", report_df
    )


def anonymized_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of k-anonymity group sizes by location, at the published, city and state levels.

    A customer in a group of size one can be singled out by location alone.
    """
    location_columns = ("original_state", "original_city", "city_state_zip")
    location_level = (
        F.when(F.grouping_id() == 0, "published")
        .when(F.grouping_id() == 1, "city")
        .otherwise("state")
    )
    group_sizes_df = (
        _build_anonymized_customers(spark, data_dir)
        .groupingSets(
            [location_columns, location_columns[:2], location_columns[:1]],
            *location_columns,
        )
        .agg(*alias_columns(place_level=location_level, group_size=F.count("*")))
        .groupBy("place_level", "group_size")
        .agg(
            *alias_columns(group_count=F.count("*"), customer_count=F.sum("group_size"))
        )
    )
    # n customers yield at most sqrt(2n) distinct group sizes, so the window partitions stay small.
    customer_total = F.sum("customer_count")
    level_window = Window.partitionBy("place_level")
    cumulative_share = customer_total.over(
        level_window.orderBy("group_size")
    ) / customer_total.over(level_window)
    return group_sizes_df.withColumn("cumulative_share", cumulative_share)


def review_contact_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews containing the customer's own email or phone, which the review mart would expose in plaintext."""
    shop = ShopEntities(spark, data_dir)
    contacts_df = staging.customer_pii(shop.table("customer_pii")).select(
        "customer_id",
        *alias_columns(
            email=null_if_empty("email"), phone=null_if_empty("phone_number")
        ),
    )
    order_contacts_df = lookup_join(
        shop.orders("customer_id"), contacts_df, "customer_id", "inner"
    )
    commented_reviews_df = shop.table("order_reviews").filter(
        any_of(F.col(column) != "" for column in COMMENT_COLUMNS)
    )

    def contains_contact(contact_column: str, text_columns: list[Column]) -> Column:
        return F.coalesce(
            any_of(F.contains(text, contact_column) for text in text_columns),
            F.lit(False),
        )

    exposure_flags = alias_columns(
        shows_email=contains_contact(
            "email", [F.lower(column) for column in COMMENT_COLUMNS]
        ),
        shows_phone=contains_contact(
            "phone", [F.col(column) for column in COMMENT_COLUMNS]
        ),
    )
    reviews_df = lookup_join(
        commented_reviews_df, order_contacts_df, "order_id", "inner"
    ).select("line_no", "review_id", "order_id", *exposure_flags)
    return reviews_df.filter("shows_email OR shows_phone")


def _build_anonymized_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return MODELS["dim_customers_anonymized"].derive(
        read_table(spark, data_dir, "customer_pii")
    )
