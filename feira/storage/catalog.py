"""Register published tables and views in the Spark catalog for SQL users and BI tools.

All tables are external, so these statements only change metadata.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from feira.storage.frames import get_column_types


@dataclass(frozen=True)
class Descriptions:
    """Table and column descriptions, keyed by name. Column descriptions apply only if the table has one too."""

    tables: dict[str, str] = field(default_factory=dict)
    columns: dict[str, str] = field(default_factory=dict)

    def of(self, table: str, column: str | None = None) -> str | None:
        table_description = self.tables.get(table.rpartition(".")[2])
        return (
            self.columns.get(column)
            if table_description and column
            else table_description
        )

    def clause(self, table: str, column: str | None = None) -> str:
        description = self.of(table, column)
        return f"COMMENT {_quote_literal(description)}" if description else ""


def create_schema(spark: SparkSession, schema: str, location: str) -> None:
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {_quote_literal(location)}"
    )


def create_view(
    view: str, source_table: str, projection_df: DataFrame, descriptions: Descriptions
) -> None:
    """Create or replace a view from a single ``select`` on ``source_table``, which may itself be a view.

    Persistent views must be defined in SQL, so each column's SQL is taken from the analyzed plan.
    """
    select_list = ", ".join(_get_column_sql(projection_df))
    column_defs = ", ".join(
        f"`{name}` {descriptions.clause(view, name)}" for name in projection_df.columns
    )
    projection_df.sparkSession.sql(
        f"CREATE OR REPLACE VIEW {view} ({column_defs}) {descriptions.clause(view)} AS SELECT {select_list} FROM {source_table}"
    )


def find_passthrough_columns(
    source_df: DataFrame, projection_df: DataFrame
) -> dict[str, str]:
    """Map output to source names for columns that a single ``select`` only copies, renames or casts to the same type."""
    return {
        name: source_column
        for name, sql in zip(
            projection_df.columns, _get_column_sql(projection_df), strict=True
        )
        for source_column, dtype in source_df.dtypes
        if sql.removesuffix(f" AS {name}")
        in (source_column, f"CAST({source_column} AS {dtype.upper()})")
    }


def register_table(
    spark: SparkSession,
    table: str,
    location: str,
    columns: Mapping[str, str],
    tags: str,
    partition_column: str | None,
    descriptions: Descriptions,
) -> None:
    """Point ``table`` at the Parquet files in ``location``. It is dropped and recreated only if its schema changes."""
    if spark.catalog.tableExists(table):
        if get_column_types(spark.table(table)) == columns:
            spark.sql(f"ALTER TABLE {table} SET LOCATION {_quote_literal(location)}")
            _update_descriptions(spark, table, descriptions)
            spark.catalog.refreshTable(table)
            return
        spark.sql(f"DROP TABLE {table}")
    partition_clause = (
        f"PARTITIONED BY (`{partition_column}`)" if partition_column else ""
    )
    column_defs = ", ".join(
        f"`{name}` {dtype} {descriptions.clause(table, name)}"
        for name, dtype in columns.items()
    )
    spark.sql(
        f"CREATE TABLE {table} ({column_defs}) USING parquet {partition_clause} {descriptions.clause(table)}"
        f" LOCATION {_quote_literal(location)} TBLPROPERTIES ('tags' = {_quote_literal(tags)})"
    )


def swap_partitions(
    spark: SparkSession,
    table: str,
    column: str,
    dropped_values: Collection[str],
    new_locations: Mapping[str, str],
) -> None:
    """Add or update the partitions in ``new_locations``, then drop those in ``dropped_values``.

    Existing partitions are updated in place, so an interruption leaves either their old or new rows readable.
    """

    def partition_spec(value: str) -> str:
        return f"PARTITION (`{column}` = {_quote_literal(value)})"

    existing_values = {
        row[0].partition("=")[2]
        for row in spark.sql(f"SHOW PARTITIONS {table}").collect()
    }
    if added_values := sorted(new_locations.keys() - existing_values):
        clauses = (
            f"{partition_spec(value)} LOCATION {_quote_literal(new_locations[value])}"
            for value in added_values
        )
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(clauses)}")
    for value in sorted(new_locations.keys() & existing_values):
        spark.sql(
            f"ALTER TABLE {table} {partition_spec(value)} SET LOCATION {_quote_literal(new_locations[value])}"
        )
    if dropped_values:
        spark.sql(
            f"ALTER TABLE {table} DROP IF EXISTS {', '.join(map(partition_spec, dropped_values))}"
        )


def get_properties(spark: SparkSession, table: str) -> dict[str, str]:
    return dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect())


def set_property(spark: SparkSession, table: str, key: str, value: str) -> None:
    spark.sql(
        f"ALTER TABLE {table} SET TBLPROPERTIES ({_quote_literal(key)} = {_quote_literal(value)})"
    )


def _get_column_sql(projection_df: DataFrame) -> list[str]:
    expressions = projection_df._jdf.queryExecution().analyzed().projectList()
    return [expressions.apply(index).sql() for index in range(expressions.size())]


def _update_descriptions(
    spark: SparkSession, table: str, descriptions: Descriptions
) -> None:
    if descriptions.of(table) is None:
        return
    if spark.catalog.getTable(table).description != descriptions.of(table):
        set_property(spark, table, "comment", descriptions.of(table))
    for column in spark.table(table).schema:
        if descriptions.of(table, column.name) not in (
            None,
            column.metadata.get("comment"),
        ):
            spark.sql(
                f"ALTER TABLE {table} ALTER COLUMN `{column.name}` {descriptions.clause(table, column.name)}"
            )


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
