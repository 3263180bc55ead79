"""Spark session setup, configuration and concurrent job execution."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These can only be set before the session starts.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A build repeats its steps for every table and generates far more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# These defaults don't affect results. Cluster and caller settings take precedence.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lets identical stages share compiled code regardless of their position in the plan.
    "spark.sql.codegen.useIdInClassName": "false",
    # Both thresholds apply to sizes measured at runtime; larger joins fall back to sort-merge join.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def build_session(
    app_name: str = "feira", settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a tuned Spark session. Master, memory, shuffle partitions and metastore come from ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_CONFIG | (settings or {}))
        .getOrCreate()
    )
    for key, value in SQL_DEFAULTS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently[T](
    spark: SparkSession, steps: Iterable[Callable[[], T]], at_once: int = 8
) -> list[T]:
    """Run independent steps concurrently, so that small tables don't leave the cluster idle.

    Every step runs to completion even if another fails; the first failure is raised afterwards.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
