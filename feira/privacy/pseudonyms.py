"""Customer mart for analysts with stronger pseudonymization.

Unkeyed phone number hashes can be brute-forced, and the generalised address often retains the zip prefix
and coordinates. This mart uses keyed hashes (HMAC) and reduces the address to city and state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.columns import alias_columns
from feira.functions.hashing import NAME_MASK, hmac_pads, hmac_pseudonymize
from feira.functions.text import null_if_empty
from feira.models import staging
from feira.sources.tables import read_table
from feira.storage.frames import create_local_df
from feira.storage.warehouse import Layer, Warehouse

# Publicly known placeholder that provides no security. Only accepted for trial runs.
EXAMPLE_SECRET = b"example-secret"


def with_keyed_pseudonyms(customer_pii: DataFrame, secret: bytes) -> DataFrame:
    """Replace email and phone with their HMAC-SHA-256. Blank values become null so they cannot link customers."""
    # Pass the key as data rather than as a literal to keep it out of query plans and therefore event logs.
    key_df = create_local_df(
        customer_pii.sparkSession, [(hmac_pads(secret),)], "pads array<binary>"
    )
    contacts = staging.customer_pii(customer_pii).withColumn("pads", key_df.scalar())
    pads = F.col("pads")[0], F.col("pads")[1]
    return contacts.select(
        "customer_id",
        *alias_columns(
            email_id=hmac_pseudonymize(null_if_empty("email"), *pads),
            phone_id=hmac_pseudonymize(null_if_empty("phone_number"), *pads),
            customer_name=F.lit(NAME_MASK),
            city_state=F.concat(
                null_if_empty("original_city"),
                F.lit(" - "),
                F.upper(null_if_empty("original_state")),
            ),
        ),
    )


def customers_keyed_pseudonyms(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    secret: bytes | None = None,
) -> DataFrame:
    """Publish the customer mart with keyed pseudonyms. ``secret`` is required when ``warehouse`` is provided."""
    if warehouse and not secret:
        raise ValueError("Keyed pseudonyms need a secret.")
    result = with_keyed_pseudonyms(
        read_table(spark, data_dir, "customer_pii"), secret or EXAMPLE_SECRET
    )
    return (warehouse or Warehouse.trial(spark)).publish(
        Layer.MARTS, "dim_customers_keyed", result
    )
