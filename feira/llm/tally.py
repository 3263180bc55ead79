"""Compute corpus-wide counts for the keys in each block.

This is a grouped count joined back to its input, designed for as many keys as the corpus has words. Each block sends
one packet of sorted, distinct keys to each range partition of the key space. Each partition aggregates its packets
and returns totals in the same order, so keys are not shuffled back. The full count table is never held in one place.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.llm.arrays import (
    lengths_to_offsets,
    find_run_starts,
    hash_to_partition,
    sum_sequences,
)
from feira.llm.blocks import Block, expand, squeeze
from feira.llm.tasks import map_batches
from feira.llm.workspace import Workspace

KEYS_PER_RANGE = 2_000_000

# Large key sets are counted in several waves, each covering part of the key space, to reduce peak disk usage.
KEYS_PER_WAVE = 100_000_000
MAX_WAVES = 4

# Returns a block's uniformly hashed 64-bit keys (the lowest bit is ignored) and a mask of the occurrences to count.
type KeysOf = Callable[[Block], tuple[np.ndarray, np.ndarray | bool]]


class KeyCounts(NamedTuple):
    """Key counts for a block. Occurrence ``i`` has key index ``slots[i]`` and global count ``totals[slots[i]]``."""

    slots: np.ndarray
    totals: np.ndarray


def map_with_key_counts(
    workspace: Workspace,
    blocks: DataFrame,
    keys_of: KeysOf,
    expected_keys: int,
    map_block: Callable[[Block, KeyCounts], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``map_block`` to each stored block and its key counts. ``expected_keys`` only affects task sizing."""
    num_waves = min(MAX_WAVES, expected_keys // KEYS_PER_WAVE + 1)
    parallelism = blocks.sparkSession.sparkContext.defaultParallelism
    parts_per_wave = max(
        2 * parallelism, math.ceil(expected_keys / num_waves / KEYS_PER_RANGE)
    )
    wave_totals = []
    for wave in range(num_waves):
        partition_keys = partial(
            _partition_keys,
            keys_of,
            range(wave * parts_per_wave, (wave + 1) * parts_per_wave),
            num_waves * parts_per_wave,
        )
        packets = map_batches(
            blocks, partition_keys, "part int, block long, keys binary, counts binary"
        )
        by_partition = packets.repartitionById(parts_per_wave, F.col("part")).groupBy(
            "part"
        )
        wave_totals.append(
            workspace.store(
                by_partition.applyInArrow(
                    _sum_key_counts, "part int, block long, totals binary"
                )
            ).rows
        )

    def apply_with_counts(rows: pa.Table, block_totals: pa.Table) -> pa.Table:
        block = Block.of(rows.to_struct_array()[0])
        totals = [
            expand(part) for part in block_totals.sort_by("part")["totals"].to_pylist()
        ]
        key_indices = np.unique(keys_of(block)[0] >> 1, return_inverse=True)[1]
        return map_block(
            block,
            KeyCounts(key_indices, np.concatenate([np.zeros(0, np.int64), *totals])),
        )

    cogrouped = blocks.groupBy("block").cogroup(
        reduce(DataFrame.union, wave_totals).groupBy("block")
    )
    return cogrouped.applyInArrow(apply_with_counts, schema)


def _partition_keys(
    keys_of: KeysOf, wanted: range, parts: int, rows: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    for block in map(Block.of, rows.to_struct_array()):
        keys, is_counted = keys_of(block)
        partition_ids = hash_to_partition(keys, parts)
        # Packing the flag into the lowest bit allows a direct sort, which is several times faster than argsort.
        flagged_keys = np.sort(
            (keys >> 1 << 1 | is_counted)[
                (partition_ids >= wanted.start) & (partition_ids < wanted.stop)
            ]
        )
        run_starts = find_run_starts(flagged_keys >> 1)
        keys = flagged_keys[run_starts] >> 1 << 1
        counts = sum_sequences(
            flagged_keys & 1, np.append(run_starts, len(flagged_keys))
        ).astype(np.uint32)
        partition_ids = hash_to_partition(keys, parts)
        partition_starts = find_run_starts(partition_ids)
        if len(partition_starts):
            yield pa.record_batch(
                {
                    "part": partition_ids[partition_starts].astype(np.int32),
                    "block": np.full(len(partition_starts), block.number),
                    "keys": list(map(squeeze, np.split(keys, partition_starts[1:]))),
                    "counts": list(
                        map(squeeze, np.split(counts, partition_starts[1:]))
                    ),
                }
            )


def _sum_key_counts(packets: pa.Table) -> pa.Table:
    keys, counts = (
        list(map(expand, packets[name].to_pylist())) for name in ("keys", "counts")
    )
    key_indices = pd.factorize(np.concatenate(keys))[0]
    totals = np.bincount(key_indices, np.concatenate(counts)).astype(np.int64)[
        key_indices
    ]
    packet_totals = [
        squeeze(totals[start:end])
        for start, end in pairwise(lengths_to_offsets(list(map(len, keys))))
    ]
    return packets.select(["part", "block"]).append_column(
        "totals", pa.array(packet_totals, pa.binary())
    )
