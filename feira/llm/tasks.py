"""Run vectorised Python inside Spark tasks on batches of bounded byte size."""

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import feira
from feira.llm.arrays import lengths_to_offsets, find_run_starts

SLICE_BYTES = 2 << 20
MEMO_BYTES = 32 << 20

# Computing values for uncached words takes far more memory per byte than a cache lookup.
_NEW_WORD_BYTES = 128 << 10


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's location on the driver to the workers' ``PYTHONPATH``, so a checkout runs uninstalled."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(feira.__file__).resolve().parents[1]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def slice_by_size(sizes: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of consecutive rows whose sizes sum to about ``limit``. Oversized rows are never split."""
    start_offsets = lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1]
    return (
        slice(start, end)
        for start, end in pairwise(
            [*find_run_starts(start_offsets // limit).tolist(), len(sizes)]
        )
    )


def apply_to_text(
    spark: SparkSession,
    work: Callable[[pa.Array], pa.Array],
    returns: str,
    text: Column | str = "text",
) -> Column:
    """Apply ``work`` to slices of a text column as an Arrow UDF. Its inputs are always non-null, valid UTF-8.

    ``work`` is broadcast, so it can hold a fixed-size model, and its caches persist across tasks.
    """
    add_package_to_worker_path(spark)
    broadcast_func = spark.sparkContext.broadcast(work)

    @F.arrow_udf(returns)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_size(pc.binary_length(texts)):
                yield broadcast_func.value(texts[row_slice])

    # Mark the UDF as nondeterministic, or the optimiser may copy it into a filter and evaluate it twice.
    return apply_to_slices.asNondeterministic()(
        F.make_valid_utf8(F.coalesce(text, F.lit("")))
    )


def map_batches(
    df: DataFrame,
    work: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(
        lambda batches: (result for batch in batches for result in work(batch)), schema
    )


class WordCache:
    """Caches a computed value for each distinct word. The cache is cleared when it exceeds ``MEMO_BYTES``."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        self._forget()

    def __call__(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._values.nbytes > MEMO_BYTES:
            self._forget()
        encoded = words.dictionary_encode()
        dictionary_indices = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(dictionary_indices >= 0)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dictionary_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = encoded.dictionary.take(misses)
            new_values = [
                self._compute(new_words[word_slice])
                for word_slice in slice_by_size(
                    pc.binary_length(new_words), _NEW_WORD_BYTES
                )
            ]
            self._values = pa.concat_arrays([self._values, *new_values])
            self._words = pa.concat_arrays([self._words, new_words])
        return self._values.take(cache_indices).take(encoded.indices)

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._values = self._compute(self._words)
