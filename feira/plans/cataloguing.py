"""Register an existing warehouse in a new session's catalog and generate its data dictionary."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.models.descriptions import get_pii_protection, get_source_columns
from feira.models.lineage import MODELS, Model
from feira.plans.build import register_view
from feira.session import run_concurrently
from feira.storage import catalog
from feira.storage.frames import create_local_df
from feira.storage.warehouse import Layer, Warehouse

log = logging.getLogger(__name__)

REGISTRATION_REPORT_SCHEMA = "model_name string, layer string, materialized string, tags string, row_count bigint"

DATA_DICTIONARY_SCHEMA = (
    "model_name string, column_name string, data_type string, source_table string, source_columns string,"
    " protection string, row_count bigint, null_count bigint, model_description string, column_description string"
)


def restore_catalog(warehouse: Warehouse) -> list[Model]:
    """Register each table's latest published version and each previously built view in this session's catalog.

    No files are written. Returns the models that can now be queried.
    """
    run_concurrently(
        warehouse.spark,
        (table.register for layer in Layer for table in warehouse.tables(layer)),
    )
    registered_names = {table.name for table in warehouse.tables(Layer.RAW)}
    for model in MODELS.values():
        was_built = warehouse.folder(model.layer, model.name).current() is not None
        if not was_built or (model.is_view and model.parent not in registered_names):
            log.warning("%s was never built from tables of this warehouse.", model.name)
            continue
        if model.is_view:
            register_view(warehouse, model)
        registered_names.add(model.name)
    return [model for model in MODELS.values() if model.name in registered_names]


def reopen_warehouse(warehouse: Warehouse) -> DataFrame:
    """Re-register an existing warehouse's tables, views, tags and descriptions without rebuilding anything.

    Returns each model's catalog metadata and row count. The count is null for models that were never built.
    """
    spark = warehouse.spark
    registered_models = restore_catalog(warehouse)

    def build_report_row(model: Model) -> tuple:
        if model not in registered_models:
            return model.name, model.layer, None, None, None
        name = warehouse.catalog_name(model.layer, model.name)
        materialized = (
            "view" if spark.catalog.getTable(name).tableType == "VIEW" else "table"
        )
        tags = catalog.get_properties(spark, name).get("tags")
        return model.name, model.layer, materialized, tags, spark.table(name).count()

    report_rows = run_concurrently(
        spark, (partial(build_report_row, model) for model in MODELS.values())
    )
    return create_local_df(spark, report_rows, REGISTRATION_REPORT_SCHEMA)


def document_warehouse(warehouse: Warehouse) -> DataFrame:
    """Write the built models' data dictionary: each column's description, lineage, PII protection and null count."""
    entries = run_concurrently(
        warehouse.spark,
        (partial(_entries, warehouse, model) for model in restore_catalog(warehouse)),
    )
    return warehouse.report(
        "data_dictionary",
        (row for model_rows in entries for row in model_rows),
        DATA_DICTIONARY_SCHEMA,
    )


def _entries(warehouse: Warehouse, model: Model) -> list[tuple]:
    """Build a model's data dictionary rows, using the catalog's types and descriptions to match what SQL users see."""
    name = warehouse.catalog_name(model.layer, model.name)
    df = warehouse.spark.table(name)
    description = warehouse.spark.catalog.getTable(name).description
    row_count, *non_null_counts = df.agg(
        F.count("*"), *map(F.count, df.columns)
    ).first()
    return [
        (
            model.name,
            column.name,
            column.dataType.simpleString(),
            model.source_table,
            ",".join(sorted(get_source_columns(model.source_table, column.name))),
            get_pii_protection(column.name),
            row_count,
            row_count - non_null_count,
            description,
            column.metadata.get("comment"),
        )
        for column, non_null_count in zip(df.schema, non_null_counts, strict=True)
    ]
