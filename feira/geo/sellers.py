"""Validate seller-entered addresses against the geolocation points."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feira.functions.columns import first_match, alias_columns
from feira.functions.numbers import zero_if_null
from feira.functions.text import padded_zip
from feira.geo.points import count_points_by_location, count_location_votes
from feira.models import staging
from feira.operators.joins import lookup_join
from feira.operators.similarity import find_nearest_text
from feira.sources.tables import read_table
from feira.storage.frames import materialize

# The join keys for each match level, ordered from best to worst.
MATCH_LEVELS = {
    "full": ("zip_prefix", "state", "city"),
    "state_only": ("zip_prefix", "state"),
    "zip_only": ("zip_prefix",),
}


def seller_geo_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's best match level against the points on zero-padded zip prefix, state and city."""
    locations = count_points_by_location(read_table(spark, data_dir, "geolocation"))
    locations, _ = materialize(
        locations.withColumn("zip_prefix", padded_zip("zip_prefix")).drop("spelling")
    )
    sellers = _read_seller_locations(spark, data_dir)
    for level, join_keys in MATCH_LEVELS.items():
        sellers = lookup_join(
            sellers,
            locations.groupBy(*join_keys).agg(F.sum("points").alias(level)),
            join_keys,
        )
    best_level = first_match(
        {level: F.isnotnull(level) for level in MATCH_LEVELS}, otherwise="zip_unknown"
    )
    return sellers.select(
        "seller_id",
        "zip_prefix",
        "city",
        "state",
        *alias_columns(match_level=best_level, point_count=zero_if_null("zip_only"))
    )


def seller_city_repair(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Map each seller's city to the closest known city name in the same state, within edit distance ``max_edits``.

    The geolocation data also has typos, so a city counts as known only if it is the most frequent in some zip prefix.
    """
    # Spark also applies a rank filter before the shuffle, so each task shuffles only its top-ranked rows per prefix.
    known_cities = (
        count_location_votes(read_table(spark, data_dir, "geolocation"))
        .withColumn(
            "place",
            F.rank().over(Window.partitionBy("zip_prefix").orderBy(F.desc("votes"))),
        )
        .filter("place = 1")
        .select("state", "city")
        .distinct()
    )
    sellers = _read_seller_locations(spark, data_dir)
    corrections = find_nearest_text(
        sellers.filter(F.col("city") != ""), known_cities, ["state"], "city", max_edits
    )
    return lookup_join(sellers, corrections, ["state", "city"]).select(
        "seller_id",
        "city",
        "state",
        *alias_columns(matched_city="nearest", edit_distance="edits")
    )


def _read_seller_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.sellers(read_table(spark, data_dir, "sellers")).select(
        "seller_id",
        *alias_columns(
            zip_prefix=padded_zip("seller_zip_code_prefix"),
            city="seller_city",
            state="seller_state",
        )
    )
