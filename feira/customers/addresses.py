"""Export the customer CSV with a full address line for every customer."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.columns import alias_columns
from feira.functions.numbers import is_finite, zero_if_null
from feira.geo.points import ZIP_PREFIX_COLUMN, get_first_point_per_prefix
from feira.operators.joins import lookup_join
from feira.sources.csv_files import export_csv
from feira.sources.tables import read_optional_table, read_table
from feira.storage.frames import materialize
from feira.storage.warehouse import Layer, Warehouse

log = logging.getLogger(__name__)

CUSTOMER_FILE = "customer_addresses.csv"

# Placeholder for a null address component.
MISSING_ADDRESS_PART = "nan"


def with_addresses(raw_customers: DataFrame, points: DataFrame | None) -> DataFrame:
    """Format each customer's address as ``street, city - state, zip``, appending the zip prefix's coordinates if known.

    ``points`` must have one row per prefix, as returned by :func:`~feira.geo.points.get_first_point_per_prefix`.
    """
    street, city, state, zip_prefix = (
        F.coalesce(f"customer_{part}", F.lit(MISSING_ADDRESS_PART))
        for part in ("street", "city", "state", "zip_code_prefix")
    )
    customers = raw_customers
    address_parts = [
        street,
        F.lit(", "),
        city,
        F.lit(" - "),
        state,
        F.lit(", "),
        zip_prefix,
    ]
    if points is not None:
        # Formatting is slow, so it is done once per prefix rather than once per customer.
        coordinates = points.filter(
            is_finite("latitude") & is_finite("longitude")
        ).select(
            F.col(ZIP_PREFIX_COLUMN).alias("customer_zip_code_prefix"),
            F.format_string(" (Lat: %.5f, Lng: %.5f)", "latitude", "longitude").alias(
                "coordinates"
            ),
        )
        customers = lookup_join(
            raw_customers, coordinates, "customer_zip_code_prefix", match_nulls=True
        )
        address_parts.append(F.col("coordinates"))
    return customers.select(
        "customer_id",
        *alias_columns(
            home_address=F.concat_ws("", *address_parts),
            original_city="customer_city",
            original_state="customer_state",
        ),
    )


def customer_address_enrich(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the customer CSV to the restricted layer and return its rows. Omit coordinates if geolocation is missing."""
    warehouse = warehouse or Warehouse.trial(spark)
    customers = read_table(spark, data_dir, "raw_customers")
    geolocation = read_optional_table(spark, data_dir, "geolocation")
    if geolocation is None:
        log.warning(
            "%s holds no geolocation table, so the addresses get no coordinates.",
            data_dir,
        )
        points = None
        metrics = {"row_count": 0, "points": 0}
    else:
        points, metrics = materialize(
            get_first_point_per_prefix(geolocation),
            points=zero_if_null(F.sum("point_count")),
        )

    output_dir = warehouse.folder(Layer.RESTRICTED, CUSTOMER_FILE)
    addresses, written_count = export_csv(
        with_addresses(customers, points), output_dir, byte_order_mark=True
    )
    warehouse.record(
        "customer_address_enrich",
        customers=customers.count(),
        points=metrics["points"],
        prefixes=metrics["row_count"],
        written_rows=written_count,
    )
    return addresses
