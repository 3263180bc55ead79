"""Numeric helpers for counts, monetary amounts and distances."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from feira.functions.columns import ColumnLike, as_column

# The data type of monetary amounts in reports.
MONEY_TYPE = "decimal(38,2)"

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
SKETCH_BITS = 14

EARTH_RADIUS_KM = 6371


def is_finite(number: ColumnLike) -> Column:
    """Return whether a number is finite. Spark sorts NaN above infinity, so one comparison excludes both."""
    return F.abs(number) < math.inf


def whole_number(number: ColumnLike) -> Column:
    """Round to the nearest 64-bit integer, with ties away from zero. Return null if NaN or out of range."""
    number = as_column(number)
    return F.when(
        (number >= -(2.0**63)) & (number < 2.0**63), F.round(number).cast("bigint")
    )


def zero_if_null(number: ColumnLike) -> Column:
    return F.coalesce(number, F.lit(0))


def as_money(amount: ColumnLike) -> Column:
    """Cast an amount to the decimal type used in reports, replacing null with 0."""
    return zero_if_null(amount).cast(MONEY_TYPE)


def total(amount: ColumnLike) -> Column:
    """Return the exact sum of a group's amounts, or 0 if it has none."""
    return as_money(F.sum(amount))


def safe_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return the quotient as a double, or null if ``denominator`` is 0."""
    return F.try_divide(as_column(numerator).cast("double"), denominator)


def clamped_log1p(number: ColumnLike) -> Column:
    """Return ``ln(1 + number)``, which keeps outliers from dominating a model. Null and negative inputs give 0."""
    return F.log1p(F.greatest(number, F.lit(0.0)))


def distinct_sketch(value: ColumnLike) -> Column:
    """Build a mergeable HyperLogLog sketch of a group's distinct non-null values.

    Values are hashed first because sketches support few input types and ignore empty strings.
    """
    return F.hll_sketch_agg(F.when(F.isnotnull(value), F.xxhash64(value)), SKETCH_BITS)


def great_circle_km(
    lat_a: ColumnLike, lng_a: ColumnLike, lat_b: ColumnLike, lng_b: ColumnLike
) -> Column:
    """Return the haversine distance in km between two points given in degrees."""
    lat_a, lng_a, lat_b, lng_b = map(F.radians, (lat_a, lng_a, lat_b, lng_b))
    haversine = (
        F.sin((lat_b - lat_a) / 2) ** 2
        + F.cos(lat_a) * F.cos(lat_b) * F.sin((lng_b - lng_a) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(haversine))
