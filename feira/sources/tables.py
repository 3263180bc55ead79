"""Readers for raw tables.

A data directory stores each table either as ``<name>.parquet`` or, if it is the raw layer of a
warehouse, as the versioned folder ``<name>``. All jobs support both layouts.
"""

from pyspark.sql import DataFrame, SparkSession

from feira.sources.schemas import SCHEMAS
from feira.storage.files import HadoopFileSystem
from feira.storage.frames import to_ddl
from feira.storage.versions import VersionedFolder


def find_table_path(spark: SparkSession, data_dir: str, name: str) -> str | None:
    parquet_path = f"{data_dir}/{name}.parquet"
    if HadoopFileSystem(spark, parquet_path).exists(parquet_path):
        return parquet_path
    return VersionedFolder(spark, f"{data_dir}/{name}").current_path()


def get_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    path = find_table_path(spark, data_dir, name)
    if path is None:
        raise FileNotFoundError(f"{data_dir} holds no table {name}.")
    return path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(to_ddl(SCHEMAS[name])).parquet(
        get_table_path(spark, data_dir, name)
    )


def read_optional_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    path = find_table_path(spark, data_dir, name)
    return spark.read.schema(to_ddl(SCHEMAS[name])).parquet(path) if path else None


def read_with_file_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw table with the schema stored in its files, so column contracts can detect schema drift.

    Only timestamps are normalized, to ``timestamp_ntz``: the stored values are UTC whether or not
    the writer marked them as instants.
    """
    df = spark.read.parquet(path)
    column_types = {
        name: "timestamp_ntz" if dtype == "timestamp" else dtype
        for name, dtype in df.dtypes
    }
    return (
        df
        if column_types == dict(df.dtypes)
        else spark.read.schema(to_ddl(column_types)).parquet(path)
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if there are fewer input files. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if len(df.inputFiles()) < parallelism else df
