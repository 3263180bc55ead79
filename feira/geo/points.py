"""Aggregate the sampled geolocation points to one row per zip prefix or per city."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.columns import alias_columns
from feira.functions.text import folded, normalize_state
from feira.operators.medians import exact_medians
from feira.operators.ranking import most_frequent
from feira.sources.schemas import LINE_NO
from feira.sources.tables import read_table
from feira.storage.frames import materialize

ZIP_PREFIX_COLUMN = "geolocation_zip_code_prefix"

# Bounding box for Brazil. Points outside it have swapped, sign-flipped or missing coordinates.
LATITUDES, LONGITUDES = (-34, 6), (-74, -34)


def in_brazil(latitude: str, longitude: str) -> Column:
    return F.col(latitude).between(*LATITUDES) & F.col(longitude).between(*LONGITUDES)


def get_first_point_per_prefix(geolocation: DataFrame) -> DataFrame:
    """Return each prefix's first point in file order, without validating it. Null prefixes form one group."""
    return geolocation.groupBy(ZIP_PREFIX_COLUMN).agg(
        *alias_columns(
            first_line_no=F.min(LINE_NO),
            latitude=F.min_by("geolocation_lat", LINE_NO),
            longitude=F.min_by("geolocation_lng", LINE_NO),
            point_count=F.count("*"),
        )
    )


def count_points_by_location(geolocation: DataFrame) -> DataFrame:
    """Count ``points`` per ``zip_prefix``, raw city ``spelling`` and state, then normalize ``city`` and ``state``.

    Aggregating first means accents are stripped once per spelling and prefix rather than once per point.
    """
    spelling_counts = geolocation.groupBy(
        ZIP_PREFIX_COLUMN, "geolocation_city", "geolocation_state"
    ).count()
    return spelling_counts.toDF(
        "zip_prefix", "spelling", "state", "points"
    ).withColumns({"city": folded("spelling"), "state": normalize_state("state")})


def count_location_votes(geolocation: DataFrame) -> DataFrame:
    """Count points as ``votes`` per ``zip_prefix``, ``city`` and ``state``, skipping points that lack any of them."""
    return (
        count_points_by_location(geolocation.filter(F.isnotnull(ZIP_PREFIX_COLUMN)))
        .groupBy("zip_prefix", "city", "state")
        # Spark would push a plain filter on city and state down to the scan, stripping accents on every row.
        .agg(
            F.sum(
                F.when((F.col("city") != "") & (F.col("state") != ""), F.col("points"))
            ).alias("votes")
        )
        .filter("votes > 0")
    )


def geo_first_per_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table with one point per zip prefix, so joins to it do not fan out."""
    return get_first_point_per_prefix(read_table(spark, data_dir, "geolocation"))


def zip_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per zip prefix with the median of its in-bounds points and its most frequent city and state."""
    geolocation = read_table(spark, data_dir, "geolocation")
    points, _ = materialize(
        geolocation.filter(F.isnotnull(ZIP_PREFIX_COLUMN)).drop(LINE_NO).distinct()
    )
    is_in_bounds = in_brazil("geolocation_lat", "geolocation_lng")
    coordinates = points.select(
        F.col(ZIP_PREFIX_COLUMN).alias("zip_prefix"),
        F.when(is_in_bounds, F.col("geolocation_lat")).alias("lat"),
        F.when(is_in_bounds, F.col("geolocation_lng")).alias("lng"),
    )
    median_columns = {"latitude": "lat", "longitude": "lng"}
    medians = exact_medians(
        coordinates,
        ["zip_prefix"],
        median_columns,
        point_count=F.count("*"),
        inside_count=F.count("lat"),
    )
    top_locations = (
        count_location_votes(points)
        .groupBy("zip_prefix")
        .agg(most_frequent("votes", "city", "state").alias("place"))
    )
    return medians.join(top_locations, "zip_prefix", "left").select(
        "zip_prefix",
        "point_count",
        "inside_count",
        *median_columns,
        "place.city",
        "place.state"
    )


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw spellings of each normalized city and pick the most frequent one for display."""
    city_keys = ("state", "city")
    is_spelling_row = F.grouping("spelling") == 0
    # Each row below represents either one spelling or one prefix of a city; the other column is null.
    counts = (
        count_points_by_location(read_table(spark, data_dir, "geolocation"))
        .groupingSets(
            [(*city_keys, "spelling"), (*city_keys, "zip_prefix")],
            *city_keys,
            "spelling",
            "zip_prefix"
        )
        .agg(F.when(is_spelling_row, F.sum("points")).otherwise(0).alias("points"))
        .filter(F.col("city") != "")
    )
    return counts.groupBy(*city_keys).agg(
        *alias_columns(
            row_count=F.sum("points"),
            spelling_count=F.count("spelling"),
            top_spelling=most_frequent("points", "spelling")["spelling"],
            top_spelling_rows=F.max("points"),
            zip_count=F.count("zip_prefix"),
        )
    )
