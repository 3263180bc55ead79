"""Staging views that clean and cast each raw table without dropping rows.

Each view is a single ``select`` and supports both batch and streaming input. Values that can't be cast
become null here and are reported by the conversion checks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.functions.columns import alias_columns
from feira.functions.hashing import surrogate_key
from feira.functions.numbers import whole_number
from feira.functions.text import (
    normalize_email,
    folded,
    on_one_line,
    normalize_state,
    trimmed,
    unless_placeholder,
)
from feira.functions.times import as_instant, parsed_time
from feira.models.declarations import AMOUNT_TYPE, ORDER_TIMESTAMP_COLUMNS

UNKNOWN = "unknown"


def customer_pii(raw: DataFrame) -> DataFrame:
    """Trim contact fields and lowercase email addresses."""
    return raw.select(
        "customer_id",
        trimmed("real_name").alias("real_name"),
        normalize_email("email").alias("email"),
        *(
            trimmed(name).alias(name)
            for name in (
                "phone_number",
                "home_address",
                "original_city",
                "original_state",
            )
        ),
    )


def geolocation(raw: DataFrame) -> DataFrame:
    """Normalize city and state, keeping every sampled point."""
    return raw.select(
        *alias_columns(
            geolocation_zip_code_prefix=F.col("geolocation_zip_code_prefix").cast(
                "string"
            ),
            latitude=F.col("geolocation_lat").cast("double"),
            longitude=F.col("geolocation_lng").cast("double"),
            city=folded("geolocation_city"),
            state=normalize_state("geolocation_state"),
        )
    )


def orders(raw: DataFrame) -> DataFrame:
    """Convert order header timestamps to UTC instants."""
    timestamps = (as_instant(name).alias(name) for name in ORDER_TIMESTAMP_COLUMNS)
    return raw.select("order_id", "customer_id", "order_status", *timestamps)


def order_items(raw: DataFrame) -> DataFrame:
    """Add a surrogate key to order lines, parse the shipping deadline and cast amounts to decimal."""
    return raw.select(
        surrogate_key("order_id", "order_item_id").alias("order_item_sk"),
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        as_instant(parsed_time("shipping_limit_date")).alias("shipping_limit_date"),
        F.col("price").cast(AMOUNT_TYPE),
        F.col("freight_value").cast(AMOUNT_TYPE),
    )


def order_payments(raw: DataFrame) -> DataFrame:
    """Add a surrogate key to payments and cast amounts to decimal."""
    return raw.select(
        surrogate_key("order_id", "payment_sequential").alias("payment_sk"),
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        F.col("payment_value").cast(AMOUNT_TYPE),
    )


def order_reviews(raw: DataFrame) -> DataFrame:
    """Replace placeholder comments with null, collapse messages to one line and parse timestamps."""
    return raw.select(
        "review_id",
        "order_id",
        *alias_columns(
            review_score=F.col("review_score").cast("bigint"),
            review_comment_title=unless_placeholder("review_comment_title"),
            review_comment_message=on_one_line(
                unless_placeholder("review_comment_message")
            ),
            review_creation_date=as_instant(parsed_time("review_creation_date")),
            review_answer_timestamp=as_instant(parsed_time("review_answer_timestamp")),
        ),
    )


def products(raw: DataFrame) -> DataFrame:
    """Shorten product column names, cast counts to integers and default null categories to ``UNKNOWN``."""
    measurements = ("weight_g", "length_cm", "height_cm", "width_cm")
    return raw.select(
        "product_id",
        *alias_columns(
            category_name=F.coalesce("product_category_name", F.lit(UNKNOWN)),
            name_length=whole_number("product_name_lenght"),
            description_length=whole_number("product_description_lenght"),
            photos_quantity=whole_number("product_photos_qty"),
        ),
        *(F.col(f"product_{name}").cast("double").alias(name) for name in measurements),
    )


def sellers(raw: DataFrame) -> DataFrame:
    """Normalize seller city and state to match :func:`geolocation`."""
    return raw.select(
        "seller_id",
        F.col("seller_zip_code_prefix").cast("string"),
        folded("seller_city").alias("seller_city"),
        normalize_state("seller_state").alias("seller_state"),
    )


def category_translation(raw: DataFrame) -> DataFrame:
    """Map each Portuguese category name to its English name."""
    return raw.select(
        "product_category_name",
        F.col("product_category_name_english").alias("category_name_english"),
    )


def exchange_rates(raw: DataFrame) -> DataFrame:
    """Cast the date and rate columns of the exchange rate history."""
    return raw.select(
        F.col("rate_date").cast("date").alias("date"),
        F.col("exchange_rate").cast("double"),
        "source_currency",
        "target_currency",
    )
