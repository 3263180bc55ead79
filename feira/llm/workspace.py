"""Store an operator's intermediate tables in the shared checkpoint directory and delete them after use."""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.session import with_settings
from feira.storage.files import HadoopFileSystem
from feira.storage.frames import Facts, run_with_metrics
from feira.storage.scratch import new_scratch_path

BROADCAST_BYTES = 16 << 20

_SPARK_CONF = {
    # A step's shuffle files are never read again once its output is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# A row can be several megabytes, so use small row groups and check their size starting from the first row.
LARGE_ROW_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def broadcast_if_small(df: DataFrame, size_bytes: int | None) -> DataFrame:
    """Add a broadcast hint to a DataFrame of at most ``BROADCAST_BYTES``. Larger ones use a shuffle join."""
    return F.broadcast(df) if (size_bytes or 0) <= BROADCAST_BYTES else df


@dataclass(frozen=True)
class MaterializedTable:
    rows: DataFrame
    facts: Facts
    discard: Callable[[], None]

    @property
    def row_count(self) -> int:
        return self.facts["row_count"]


class Workspace(ExitStack):
    """Stores intermediate results as files, which survive executor loss, and deletes them when the context exits.

    An operator's final result must outlive the context, so it is written with ``materialize`` instead.
    """

    def __init__(self, spark: SparkSession):
        super().__init__()
        self._spark = spark
        self._parent = new_scratch_path(spark, "corpus")

    def __enter__(self) -> "Workspace":
        self.enter_context(with_settings(self._spark, _SPARK_CONF))
        return self

    def store(self, df: DataFrame, **measures: Column) -> MaterializedTable:
        cleanup_stack = self.enter_context(ExitStack())
        folder_name = cleanup_stack.enter_context(
            HadoopFileSystem(self._spark, self._parent).temporary_folder(self._parent)
        )
        path = f"{self._parent}/{folder_name}/rows"

        def write(observed_df: DataFrame) -> None:
            observed_df.write.options(**LARGE_ROW_OPTIONS).parquet(
                path, compression="zstd"
            )

        metrics = run_with_metrics(df, write, **measures)
        return MaterializedTable(
            self._spark.read.schema(df.schema).parquet(path),
            metrics,
            cleanup_stack.close,
        )
