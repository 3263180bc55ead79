"""DataFrame helpers for collecting metrics during a write and creating small local DataFrames."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feira.functions.columns import alias_columns
from feira.storage.scratch import new_scratch_path

# Metrics collected during a write. Always includes ``row_count``.
type Facts = dict[str, Any]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from rows on the driver, such as report rows.

    Converting through Arrow produces a local relation, which needs no Python workers.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def get_column_types(df: DataFrame) -> dict[str, str]:
    return dict(df.dtypes)


def to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def run_with_metrics(
    df: DataFrame, action: Callable[[DataFrame], object], **measures: Column
) -> Facts:
    """Run ``action`` on ``df`` and return ``row_count`` and the given aggregates, computed in the same pass."""
    observation = Observation()
    action(df.observe(observation, *alias_columns(row_count=F.count("*"), **measures)))
    return observation.get


def materialize(
    df: DataFrame, keep: Column | None = None, **measures: Column
) -> tuple[DataFrame, Facts]:
    """Truncate the lineage of an intermediate result by writing it to the shared scratch folder.

    Unlike a cache, the files survive executor loss, and they give the optimizer size statistics.
    Returns the stored rows, filtered by ``keep``, and the metrics computed before filtering.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")

    def write(observed_df: DataFrame) -> None:
        (observed_df if keep is None else observed_df.where(keep)).write.parquet(path)

    metrics = run_with_metrics(df, write, **measures)
    return spark.read.schema(df.schema).parquet(path), metrics
