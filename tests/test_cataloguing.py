"""Tests for reopening and documenting a built warehouse."""

import re
from pathlib import Path

import pytest

from feira.models.descriptions import get_source_columns
from feira.models.lineage import MARTS, MODELS
from feira.plans.build import build_without_checks
from feira.plans.cataloguing import document_warehouse, reopen_warehouse
from feira.plans.marts import dim_sellers
from feira.sources.tables import read_table
from feira.storage.warehouse import Layer, Warehouse
from tests.support import get_query_plan, count_tuples


@pytest.fixture(scope="module")
def built(spark, sound) -> Warehouse:
    warehouse = Warehouse.trial(spark)
    build_without_checks(warehouse, sound)
    return warehouse


def with_empty_catalog(warehouse: Warehouse) -> Warehouse:
    """Simulate a new process by dropping the warehouse's tables and views from the catalog while keeping its files."""
    spark = warehouse.spark
    for schema in filter(spark.catalog.databaseExists, map(warehouse.schema, Layer)):
        for table in spark.catalog.listTables(schema):
            spark.sql(
                f"DROP {'VIEW' if table.tableType == 'VIEW' else 'TABLE'} IF EXISTS {schema}.{table.name}"
            )
    return Warehouse(spark, warehouse.root, warehouse.prefix)


def test_reopen_restores_catalog_without_modifying_files(spark, built):
    def snapshot_tables() -> list:
        dfs = (
            spark.table(built.catalog_name(model.layer, name))
            for name, model in MODELS.items()
        )
        return [(df.schema, count_tuples(df)) for df in dfs]

    def get_file_mtimes() -> dict:
        return {
            path: path.stat().st_mtime_ns
            for path in Path(built.root.removeprefix("file:")).rglob("*")
        }

    spark.range(9).write.parquet(
        f"{built.location(Layer.MARTS)}/dim_order/version=half-written"
    )
    before = snapshot_tables(), get_file_mtimes()
    report = {
        row.model_name: row[1:]
        for row in reopen_warehouse(with_empty_catalog(built)).collect()
    }
    assert (snapshot_tables(), get_file_mtimes()) == before
    assert report["stg_order_items"] == ("staging", "view", None, 3)
    assert report["dim_order"] == ("marts", "table", "analytics", 2)
    assert report["dim_customers_crm"] == ("restricted", "table", "pii,sensitive", 2)


def test_reopen_registers_built_models_and_reports_unbuilt_models(
    spark, warehouse, sound
):
    dim_sellers(spark, sound, warehouse)
    row_counts = dict(
        reopen_warehouse(with_empty_catalog(warehouse))
        .select("model_name", "row_count")
        .collect()
    )
    assert row_counts == dict.fromkeys(MODELS) | {"dim_sellers": 1}


def test_data_dictionary_describes_every_catalog_column(spark, built):
    entries = {
        (row.model_name, row.column_name): row
        for row in document_warehouse(with_empty_catalog(built)).collect()
    }
    assert len(entries) == 138 and all(
        row.model_description and row.column_description for row in entries.values()
    )
    assert entries["dim_customers_anonymized", "city_state_zip"][2:8] == (
        ("string", "customer_pii", "home_address", "generalized", 2, 1)
    )
    assert entries["dim_order_items", "price"][2:6] == (
        "decimal(38,9)",
        "order_items",
        "price",
        None,
    )
    assert all(
        column.description
        for column in spark.catalog.listColumns(
            built.catalog_name(Layer.RAW, "products")
        )
    )


def test_declared_column_lineage_matches_query_plan(spark, sound):
    for model in (*MARTS, MODELS["int_customer_security"]):
        df = model.derive(read_table(spark, sound, model.source_table))
        for column in df.columns:
            read_schema = re.search(
                r"ReadSchema: struct<(.*)>", get_query_plan(df.select(column))
            )[1]
            assert re.findall(r"(\w+):", read_schema) == get_source_columns(
                model.source_table, column
            )
