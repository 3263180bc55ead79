"""Report the values that fail data quality checks so they can be fixed at the source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.columns import all_not_null, any_of, alias_columns
from feira.functions.text import trimmed
from feira.functions.times import parsed_time
from feira.operators.joins import lookup_join
from feira.operators.merging import union_all
from feira.operators.repeats import find_duplicate_hashes
from feira.quality.checks import find_failing_values
from feira.quality.reports import read_relations
from feira.quality.rules import (
    ACCEPTED_VALUES,
    RELATIONSHIPS,
    STRING_TIMESTAMP_COLUMNS,
    ACCEPTED_VALUE_CHECKS,
)
from feira.sources.schemas import get_file_columns
from feira.sources.tables import read_table

# Columns expected to uniquely identify a row in each table.
NATURAL_KEYS = {
    "raw_orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id",),
    "exchange_rates": ("rate_date",),
}


def duplicate_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys. A ``version_count`` of 1 means exact duplicates; more means conflicting rows.

    Duplicates are rare, so the first pass shuffles only a hash of each key. Full rows are compared only
    for hashes that occur more than once, which also resolves hash collisions.
    """
    tables = {
        table: read_table(spark, data_dir, table)
        .filter(all_not_null(*keys))
        .withColumn("key_hash", F.xxhash64(F.lit(table), *keys))
        for table, keys in NATURAL_KEYS.items()
    }
    duplicate_hashes = find_duplicate_hashes(
        union_all(df.select("key_hash") for df in tables.values()), "key_hash"
    )

    def find_duplicate_keys(table: str) -> DataFrame:
        key_value = F.concat_ws(
            "-", *(F.col(key).cast("string") for key in NATURAL_KEYS[table])
        )
        versions = (
            lookup_join(tables[table], duplicate_hashes, "key_hash", "semi")
            .groupBy(*get_file_columns(table))
            .count()
        )
        return (
            versions.groupBy(*NATURAL_KEYS[table])
            .agg(*alias_columns(row_count=F.sum("count"), version_count=F.count("*")))
            .filter("row_count > 1")
            .select(
                *alias_columns(table_name=F.lit(table), key_value=key_value),
                "row_count",
                "version_count"
            )
        )

    return union_all(map(find_duplicate_keys, NATURAL_KEYS))


def unaccepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values outside their column's accepted list, flagged ``curable`` if only case or padding differs."""
    normalized = F.lower(trimmed("value"))
    is_fixable = any_of(
        (F.col("column_name") == column)
        & normalized.isin([str(value).lower() for value in values])
        for column, values in ACCEPTED_VALUES.items()
    )
    return find_failing_values(
        ACCEPTED_VALUE_CHECKS, read_relations(spark, data_dir, ACCEPTED_VALUE_CHECKS)
    ).select(
        "table_name",
        "column_name",
        F.col("value").alias("bad_value"),
        "row_count",
        is_fixable.alias("curable"),
    )


def orphan_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign key values missing from their parent table, including untranslated categories."""
    return find_failing_values(
        RELATIONSHIPS, read_relations(spark, data_dir, RELATIONSHIPS)
    ).select(
        *alias_columns(
            child_table="table_name", child_column="column_name", missing_value="value"
        ),
        "parent_table",
        "row_count"
    )


def time_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timestamp strings that staging cannot parse, each with an example order ID."""
    raw_timestamps = union_all(
        read_table(spark, data_dir, table)
        .unpivot("order_id", columns, "column_name", "raw_value")
        .withColumn("table_name", F.lit(table))
        for table, columns in STRING_TIMESTAMP_COLUMNS.items()
    )
    return (
        raw_timestamps.filter(
            F.isnotnull("raw_value") & F.isnull(parsed_time("raw_value"))
        )
        .groupBy("table_name", "column_name", "raw_value")
        .agg(*alias_columns(row_count=F.count("*"), first_order_id=F.min("order_id")))
    )
