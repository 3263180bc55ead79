"""Distributed prefix doubling to find runs of symbols that occur more than once in a corpus.

Each iteration globally sorts the pairs (rank at i, rank at i + span) from all blocks. A pair's new rank is its first
position in that order, so each rank now covers twice as many symbols. A position drops out as soon as its rank is
unique, and a run drops out once it is unique or fully ranked; its last iteration uses the offset that exactly reaches
its end. Ranks follow suffix array order up to the current depth, so equal ranks imply equal symbols.
"""

from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feira.functions.columns import alias_columns
from feira.llm.arrays import (
    to_list_array,
    merge_intervals,
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
)
from feira.llm.blocks import Block
from feira.llm.tasks import map_batches
from feira.llm.workspace import MaterializedTable, Workspace

PAIRS_SCHEMA = (
    "pairs array<struct<left: long, right: long, length: long, copies: long>>"
)
UNIQUE = 0


def with_pairs(
    block: Block,
    positions: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    lengths: np.ndarray,
) -> pa.RecordBatch:
    """Serialize a block to a row with the deduplicated ``pairs`` to rank.

    A pair listed twice at the same position counts as a single occurrence, not as a repeat.
    """
    slots = np.zeros(len(left), np.int64)
    for column in (left, right, lengths):
        slots = pd.factorize(slots << 32 | pd.factorize(column)[0])[0]
    distinct_idx = np.zeros(slots.max(initial=-1) + 1, np.int64)
    distinct_idx[slots] = np.arange(len(slots))
    counts = 1 + np.bincount(
        slots[positions != positions[distinct_idx][slots]], minlength=len(distinct_idx)
    )
    left = left[distinct_idx].astype(np.int64)
    right = right[distinct_idx].astype(np.int64)
    pairs = to_struct_array(
        left=left, right=right, length=lengths[distinct_idx], copies=counts
    )
    return replace(block, arrays=block.arrays | {"slots": slots}).as_row(
        pairs=to_list_array(pairs, [0, len(pairs)])
    )


def rank_pairs(
    workspace: Workspace,
    blocks: DataFrame,
    map_fn: Callable[[Block, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Rank pairs globally and apply ``map_fn`` to each materialized block and its ranks (``UNIQUE`` if unrepeated)."""
    key_cols = ["left", "right", "length"]
    window = Window.partitionBy(*key_cols)
    ranks = (
        blocks.select("block", F.posexplode("pairs").alias("slot", "pair"))
        .select("block", "slot", "pair.*")
        .orderBy(*key_cols)
        .withColumn("place", F.monotonically_increasing_id() + 1)
        .select(
            "block",
            "slot",
            *alias_columns(
                rank=F.min("place").over(window), total=F.sum("copies").over(window)
            ),
        )
        .where("total > 1")
        .groupBy("block")
        .agg(F.collect_list(F.struct("slot", "rank")).alias("ranks"))
    )

    def apply_ranks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row in batch.to_struct_array():
            block = Block.of(row)
            slots = block.arrays.pop("slots")
            rank_by_slot = np.full(len(slots), UNIQUE)
            if (block_ranks := row["ranks"].values) is not None:
                rank_by_slot[block_ranks.field("slot").to_numpy()] = block_ranks.field(
                    "rank"
                ).to_numpy()
            yield map_fn(block, rank_by_slot[slots])

    return map_batches(
        blocks.drop("pairs").join(workspace.store(ranks).rows, "block", "left"),
        apply_ranks,
        schema,
    )


def with_runs(block: Block, symbols: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
    """Build a block's initial row for ``rank_runs``. Each symbol is a pair of 64-bit integers.

    Every block array must hold one value per run, including ``begin`` and ``length``, both measured in symbols.
    """
    runs = block.arrays | {"rank": np.full(len(block.arrays["begin"]), UNIQUE)}
    positions = np.arange(len(symbols[0]))
    starts = np.append(positions, runs["begin"][runs["length"] == 1])
    block = replace(block, arrays=runs | {"positions": positions})
    return with_pairs(
        block,
        starts,
        symbols[0][starts],
        symbols[1][starts],
        np.ones(len(starts), np.int64),
    )


def rank_runs(workspace: Workspace, blocks: DataFrame) -> MaterializedTable:
    """Return the blocks filtered to repeated runs. Two runs are equal iff their ``length`` and ``rank`` match."""
    metrics = {"waiting": F.sum(F.size("pairs"))}
    state = workspace.store(blocks, **metrics)
    span = 1
    while state.facts["waiting"]:
        with Workspace(blocks.sparkSession) as step:
            step.callback(state.discard)
            state = workspace.store(
                rank_pairs(
                    step, state.rows, partial(_double_span, span), blocks.schema.toDDL()
                ),
                **metrics,
            )
        span *= 2
    return state


def _double_span(span: int, block: Block, answers: np.ndarray) -> pa.RecordBatch:
    """Apply the ranks for ``span`` symbols (``answers``), drop unique runs, and emit pairs for twice the span."""
    runs = block.arrays
    positions = runs.pop("positions")
    begin, length = runs["begin"], runs["length"]
    ranks = np.full(
        max(positions.max(initial=0) + 1, (begin + length).max(initial=0)), UNIQUE
    )
    ranks[positions] = answers[: len(positions)]
    runs["rank"][(length > span // 2) & (length <= span)] = answers[len(positions) :]

    unique_prefix_sum = lengths_to_offsets(ranks == UNIQUE)
    is_tied = (
        unique_prefix_sum[begin + np.maximum(length - span, 0) + 1]
        == unique_prefix_sum[begin]
    )
    keep_mask = np.where(length > span, is_tied, runs["rank"] != UNIQUE)
    runs = {name: values[keep_mask] for name, values in runs.items()}

    begin, length = runs["begin"], runs["length"]
    is_longer = length > 2 * span
    is_final = (length > span) & (length <= 2 * span)
    range_starts, range_ends = merge_intervals(
        begin[is_longer], (begin + length)[is_longer] - 2 * span + 1
    )
    positions = concat_ranges(range_starts, range_ends - range_starts)
    starts = np.append(positions, begin[is_final])
    lengths = np.append(np.full(len(positions), 2 * span), length[is_final])
    block = replace(block, arrays=runs | {"positions": positions})
    return with_pairs(
        block, starts, ranks[starts], ranks[starts + lengths - span], lengths
    )
