"""Review mart with redacted comments, since customers often include contact details in them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.numbers import zero_if_null
from feira.models import staging
from feira.models.entities import COMMENT_COLUMNS
from feira.sources.tables import read_table
from feira.storage.warehouse import Layer, Warehouse

_EMAIL_CHARS = r"\p{L}\p{M}\p{N}._%+\-"

_SEPARATOR = r"[\p{Zs}\t.\p{Pd}]{0,3}"
_COUNTRY_CODE = rf"(?:\+{_SEPARATOR}[0-9]{{1,3}}|55){_SEPARATOR}"
# Two digits without parentheses are not treated as an area code if they end a date or time.
_AREA_CODE = rf"(?:\({_SEPARATOR}0?[0-9]{{2}}{_SEPARATOR}\)|(?<![0-9][:/.\-])0?[0-9]{{2}}){_SEPARATOR}"
_SUBSCRIBER_NUMBER = rf"(?:9{_SEPARATOR})?[0-9]{{4,5}}{_SEPARATOR}[0-9]{{4}}(?![0-9])"
_YEAR_RANGE = rf"(?:19|20)[0-9]{{2}}{_SEPARATOR}(?:19|20)[0-9]{{2}}(?![0-9])"

# Redaction patterns, applied in order. The lookbehinds keep matching linear in word length. A phone number is a
# subscriber number with optional area and country codes or, erring towards over-redaction, any run of 10+ digits.
CONTACT_PATTERNS = {
    "email": rf"(?<![{_EMAIL_CHARS}])[{_EMAIL_CHARS}]++@[{_EMAIL_CHARS}@]++",
    "phone": rf"(?<![0-9])(?=[0-9+(])(?!{_YEAR_RANGE})(?:(?:(?:{_COUNTRY_CODE})?{_AREA_CODE})?{_SUBSCRIBER_NUMBER}|\+?[0-9]{{10,}}+)",
}


def redact_comments(reviews: DataFrame) -> DataFrame:
    """Replace contact details in titles and messages with ``[email]`` or ``[phone]``, and count each per review."""
    for pii_type, pattern in CONTACT_PATTERNS.items():
        match_count = sum(
            zero_if_null(F.regexp_count(column, F.lit(pattern)))
            for column in COMMENT_COLUMNS
        )
        redacted = {
            column: F.regexp_replace(column, pattern, f"[{pii_type}]")
            for column in COMMENT_COLUMNS
        }
        reviews = reviews.withColumns(redacted | {f"{pii_type}s_hidden": match_count})
    return reviews


def reviews_redacted(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the review mart with email addresses and phone numbers redacted from the comments."""
    reviews = redact_comments(
        staging.order_reviews(read_table(spark, data_dir, "order_reviews"))
    )
    return (warehouse or Warehouse.trial(spark)).publish(
        Layer.MARTS, "dim_order_reviews_redacted", reviews
    )
