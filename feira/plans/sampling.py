"""Create a small, referentially consistent sample of the data for trial builds."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feira.functions.hashing import in_hash_sample
from feira.geo.points import ZIP_PREFIX_COLUMN
from feira.operators.joins import lookup_join
from feira.session import run_concurrently
from feira.sources.tables import read_table
from feira.storage.frames import create_local_df
from feira.storage.warehouse import Layer, Warehouse

ORDER_TABLES = ("raw_orders", "order_items", "order_payments", "order_reviews")

# Maps each parent table to the sampled child table that references it and their join key.
PARENT_TABLES = {
    "customer_pii": ("raw_orders", "customer_id"),
    "products": ("order_items", "product_id"),
    "sellers": ("order_items", "seller_id"),
}


def ci_sample(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    sixteenths: int = 1,
    with_lookups: bool = False,
) -> DataFrame:
    """Copy a deterministic sample of orders and all related rows to the raw layer under the prefix ``<prefix>_ci``.

    Sampling depends only on the order ID, so the order tables are consistent without a join, and an order
    stays in the sample as the data grows. ``with_lookups`` adds the exchange rates, the translations and the
    sellers' geolocation points, so that every model can be built. Returns the source and sample row counts
    for each table.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    ci_warehouse = warehouse.with_prefix(f"{warehouse.prefix}_ci")
    read_source = partial(read_table, spark, data_dir)
    samples = {
        table: read_source(table).filter(in_hash_sample("order_id", sixteenths))
        for table in ORDER_TABLES
    }
    for table, (child_table, join_key) in PARENT_TABLES.items():
        samples[table] = read_source(table).join(
            samples[child_table].select(join_key).distinct(), join_key, "semi"
        )
    if with_lookups:
        zip_prefixes_df = (
            samples["sellers"]
            .select("seller_zip_code_prefix")
            .distinct()
            .toDF(ZIP_PREFIX_COLUMN)
        )
        samples["geolocation"] = lookup_join(
            read_source("geolocation"), zip_prefixes_df, ZIP_PREFIX_COLUMN, "semi"
        )
        samples |= {
            table: read_source(table)
            for table in ("category_translation", "exchange_rates")
        }

    def write_sample(table: str) -> tuple[str, int, int]:
        version = ci_warehouse.table(Layer.RAW, table).replace(samples[table])
        return table, read_source(table).count(), version.facts["row_count"]

    row_counts = run_concurrently(
        spark, (partial(write_sample, table) for table in samples)
    )
    return create_local_df(
        spark, row_counts, "table_name string, source_rows bigint, sample_rows bigint"
    )
