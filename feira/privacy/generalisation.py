"""Generalise customer locations to satisfy k-anonymity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.defaults import PLACEHOLDER_EMAILS
from feira.functions.columns import alias_columns
from feira.functions.hashing import pseudonymize
from feira.functions.text import (
    folded,
    padded_zip,
    normalize_personal_email,
    normalize_state,
    null_if_empty,
)
from feira.models.entities import ShopEntities
from feira.operators.joins import lookup_join
from feira.operators.merging import union_all
from feira.storage.frames import materialize
from feira.storage.warehouse import Layer, Warehouse

# Generalisation levels from finest to coarsest, with the columns published at each level.
LOCATION_LEVELS = {
    "zip": ("state", "city", "zip_prefix"),
    "city": ("state", "city"),
    "state": ("state",),
}


def customers_k_anonymous(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    min_people: int = 10,
    placeholders: Sequence[str] = PLACEHOLDER_EMAILS,
) -> DataFrame:
    """Publish each customer's location at the finest level whose group has at least ``min_people`` people.

    People are identified by email, since a repeat buyer has many customer IDs. IDs without a personal email
    could all belong to one person, so they are assigned to groups but never count towards group size. Customers
    assigned to a finer level are excluded from coarser counts, so a city's remaining customers must meet the
    threshold on their own. The location is suppressed for customers who qualify at no level.
    """
    shop = ShopEntities(spark, data_dir)
    customers = shop.table("raw_customers").join(shop.people(), "customer_id", "left")
    location_columns = alias_columns(
        state=null_if_empty(normalize_state("customer_state")),
        city=null_if_empty(folded("customer_city")),
        zip_prefix=null_if_empty(padded_zip("customer_zip_code_prefix")),
    )
    person_key = pseudonymize(normalize_personal_email("email", placeholders)).alias(
        "person"
    )
    unassigned, _ = materialize(
        customers.select("customer_id", person_key, *location_columns)
    )

    level_dfs = []
    for level, group_columns in LOCATION_LEVELS.items():
        group_sizes = unassigned.groupBy(*group_columns).agg(
            F.count_distinct("person").alias("people")
        )
        eligible_groups, _ = materialize(
            group_sizes.filter(F.col("people") >= min_people)
        )
        assigned = lookup_join(unassigned, eligible_groups, group_columns, "inner")
        level_dfs.append(
            assigned.select(
                "customer_id",
                F.lit(level).alias("place_level"),
                *group_columns,
                "people"
            )
        )
        unassigned = lookup_join(unassigned, eligible_groups, group_columns, "anti")
    result = union_all(
        [
            *level_dfs,
            unassigned.select("customer_id", F.lit("none").alias("place_level")),
        ]
    )
    return (warehouse or Warehouse.trial(spark)).publish(
        Layer.MARTS, "dim_customer_places", result
    )
