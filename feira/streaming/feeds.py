"""Read file streams, deduplicate them, and write them to the warehouse.

Each stream's checkpoint is stored in the warehouse alongside its tables. On restart, Spark
replays the unfinished micro-batch with the same batch ID, so every sink here is
idempotent.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.session import with_settings
from feira.sources.schemas import SCHEMAS
from feira.storage.frames import to_ddl, create_local_df
from feira.storage.warehouse import Layer, Table, Warehouse

BATCH_ID = "batch_id"

# Number of same-tier partitions compacted into one. Keeps the partition count logarithmic in the batch count.
MERGED_AT_ONCE = 16

# Late rows must not be dropped, so state is never evicted and must be stored on disk instead of the heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class LandingZone:
    """A landing folder with one subfolder of incoming Parquet files per table, named after the table."""

    path: str
    files_per_batch: int = 1000

    def stream(self, spark: SparkSession, table: str) -> DataFrame:
        reader = spark.readStream.schema(to_ddl(SCHEMAS[table])).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.parquet(f"{self.path}/{table}")


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation combines
    them before the shuffle. A row is new if all its occurrences have the same batch timestamp.
    """
    return (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def run_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    sink: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Pass all data that arrived since the last run to ``sink`` in micro-batches, then stop.

    The number of state partitions is fixed at the first run's ``spark.sql.shuffle.partitions``.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful streams disable adaptive query execution. Re-enable it so the sink can split skewed partitions.
        with with_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            sink(batch_df, batch_id)

    # The query copies the session config at startup, so the settings can be restored right after.
    with with_settings(warehouse.spark, STATE_STORE_CONFIG):
        query = (
            stream_df.writeStream.outputMode(mode)
            .foreachBatch(write_batch)
            .option("checkpointLocation", f"{warehouse.location(Layer.STREAMS)}/{name}")
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_batch(table: Table, rows: DataFrame, batch_id: int) -> None:
    """Idempotently append a micro-batch as a ``batch_id`` partition, periodically compacting earlier ones into it."""
    version = table.versions.current()
    if version and version.facts[BATCH_ID] == batch_id:
        # Already committed before a restart. The batch must still be consumed for the streaming state to advance.
        rows.count()
        table.register(version)
        return
    compaction_span = 1
    while (batch_id + 1) % (compaction_span * MERGED_AT_ONCE) == 0:
        compaction_span *= MERGED_AT_ONCE
    ids_to_compact = [
        int(value)
        for value in table.partitions()
        if int(value) > batch_id - compaction_span
    ]
    if ids_to_compact:
        rows = rows.unionByName(
            table.read(version)
            .filter(F.col(BATCH_ID).isin(ids_to_compact))
            .drop(BATCH_ID)
        )
    rows = rows.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))
    table.replace_partitions(
        rows, BATCH_ID, emptied=ids_to_compact, **{BATCH_ID: F.lit(batch_id)}
    )


def result(table: Table, columns: Mapping[str, str]) -> DataFrame:
    """Read ``columns`` from a stream's output table, or return an empty DataFrame if it doesn't exist yet."""
    return (
        table.read().select(*columns)
        if table.exists()
        else create_local_df(table.warehouse.spark, [], to_ddl(columns))
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch within the block, so writing it to several tables doesn't recompute it."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
