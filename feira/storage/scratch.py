"""Scratch folders for intermediate results, on shared storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from feira.session import with_settings
from feira.storage.files import HadoopFileSystem

CHECKPOINT_CONFIG_KEY = "spark.checkpoint.dir"

# Set during a run to the name of the parent folder for that run's scratch data.
_RUN_CONFIG_KEY = "feira.scratch.run"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """The path of a new folder within the one that the cluster names in ``spark.checkpoint.dir``."""
    return f"{_get_scratch_root(spark)}/{spark.conf.get(_RUN_CONFIG_KEY, 'feira')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def cleaning_up(spark: SparkSession) -> Iterator[None]:
    """Place a run's scratch data in a temporary folder that is deleted on exit.

    DataFrames created during the run may read from that folder, so they can't be used afterwards.
    """
    root = _get_scratch_root(spark)
    with HadoopFileSystem(spark, root).temporary_folder(root) as name, with_settings(
        spark, {_RUN_CONFIG_KEY: name}
    ):
        yield


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. If it is unset, use a temporary one in local mode and fail otherwise."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_CONFIG_KEY} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="feira-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")
