"""Publish individual marts on demand.

Unlike the quality-gated build, these jobs publish even if data quality checks fail, and write the
results to ``audit.<mart>_checks``. Only a column contract violation blocks publishing.
"""

from pyspark.sql import DataFrame, SparkSession

from feira.models.descriptions import DESCRIPTIONS
from feira.models.lineage import MODELS
from feira.plans.build import attach_source, register_view
from feira.quality.checks import run_checks
from feira.quality.contracts import enforce_contract
from feira.quality.reports import report_check_results
from feira.quality.rules import CONVERSION_CHECKS, SOURCE_CHECKS, STAGING_CHECKS
from feira.session import run_concurrently
from feira.sources.loading import load_table
from feira.sources.tables import read_with_file_schema, read_table, get_table_path
from feira.storage.warehouse import Layer, Warehouse


def publish_mart(
    spark: SparkSession, data_dir: str, name: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fully refresh a mart from its raw table and report that table's check results."""
    warehouse, mart = warehouse or Warehouse.trial(spark), MODELS[name]
    warehouse.describe(DESCRIPTIONS)
    checks = [
        check
        for check in SOURCE_CHECKS + STAGING_CHECKS + CONVERSION_CHECKS
        if check.table == mart.source_table
    ]
    parents = {check.parent.relation for check in checks if check.parent}
    relations = {parent: read_table(spark, data_dir, parent) for parent in parents}
    relations[mart.source_table] = read_with_file_schema(
        spark, get_table_path(spark, data_dir, mart.source_table)
    )
    for model in mart.lineage:
        relations[model.name] = enforce_contract(
            model, model.transform(relations[model.parent])
        )

    def run_and_report_checks() -> DataFrame:
        return report_check_results(
            warehouse, f"{name}_checks", run_checks(checks, relations)
        )

    mart_df, _ = run_concurrently(
        spark,
        [
            lambda: warehouse.publish(mart.layer, name, relations[name]),
            run_and_report_checks,
        ],
    )
    return mart_df


def publish_rates_mart(warehouse: Warehouse, history_path: str) -> DataFrame:
    """Load a full-history CSV file into the raw table and publish the exchange rate mart from it."""
    load_table(warehouse, history_path, "exchange_rates")
    return publish_mart(
        warehouse.spark, warehouse.location(Layer.RAW), "dim_exchange_rates", warehouse
    )


def int_customer_security(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Register the view that pairs plaintext and protected values, for staff authorized to resolve pseudonyms."""
    warehouse = warehouse or Warehouse.trial(spark)
    view = MODELS["int_customer_security"]
    warehouse.describe(DESCRIPTIONS)
    if attach_source(warehouse, data_dir, view.source_table) is None:
        raise FileNotFoundError(f"{data_dir} holds no table {view.source_table}.")
    register_view(warehouse, MODELS[view.parent])
    return register_view(warehouse, view)


def dim_customers_anonymized(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the analyst-facing customer mart, with email and phone hashed, name masked and street omitted."""
    return publish_mart(spark, data_dir, "dim_customers_anonymized", warehouse)


def dim_customers_crm(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the marketing mart to the restricted layer, with cleaned contact data in plaintext."""
    return publish_mart(spark, data_dir, "dim_customers_crm", warehouse)


def dim_order(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the order mart, with all order headers and their timestamps in UTC."""
    return publish_mart(spark, data_dir, "dim_order", warehouse)


def dim_order_items(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the order item mart, with a surrogate key per item, a typed deadline and exact amounts."""
    return publish_mart(spark, data_dir, "dim_order_items", warehouse)


def dim_order_payments(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the payment mart, with a surrogate key per payment and exact amounts."""
    return publish_mart(spark, data_dir, "dim_order_payments", warehouse)


def dim_order_reviews(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the review mart, with placeholder comments set to null, single-line messages and parsed timestamps."""
    return publish_mart(spark, data_dir, "dim_order_reviews", warehouse)


def dim_products(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the product mart, with short column names, integer counts and 'unknown' for missing categories."""
    return publish_mart(spark, data_dir, "dim_products", warehouse)


def dim_sellers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the seller mart, with city and state normalized to match the geolocation mart."""
    return publish_mart(spark, data_dir, "dim_sellers", warehouse)


def dim_geolocation(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the geolocation mart, keeping every sampled point and normalizing city and state."""
    return publish_mart(spark, data_dir, "dim_geolocation", warehouse)


def dim_product_category_translation(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the lookup mart that maps Portuguese category names to English."""
    return publish_mart(spark, data_dir, "dim_product_category_translation", warehouse)


def dim_exchange_rates(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the exchange rate mart from the current raw table."""
    return publish_mart(spark, data_dir, "dim_exchange_rates", warehouse)
