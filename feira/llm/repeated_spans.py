"""Exact substring deduplication using a sparse suffix array built by prefix doubling.

A window is a substring of the threshold length. Ranking the suffix at every byte would shuffle the corpus hundreds of
times, so texts are first split into phrases at minimisers, which fall at the same positions in identical text. The
minimiser at the start of a window is its anchor. Only suffixes at anchors are ranked, with phrases as the alphabet.
For each anchor, prefix doubling ranks two runs of phrases:

- the core, which is contained in all of the anchor's windows. If it is unique, every window is unique.
- the hull, which covers all of the anchor's windows. If it is repeated, every window is repeated.

This resolves all windows except those at the boundaries of a repeat, which need one more sort, keyed on the core's
rank and its flanking bytes. The result is byte-for-byte identical to comparing all windows.
"""

from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.functions.columns import alias_columns
from feira.llm.arrays import (
    sliding_uint64,
    hash_spans,
    merge_intervals,
    concat_ranges,
    find_run_starts,
)
from feira.llm.blocks import Block, build_text_blocks
from feira.llm.corpus import text_hash_key
from feira.llm.prefix_doubling import (
    PAIRS_SCHEMA,
    UNIQUE,
    rank_runs,
    rank_pairs,
    with_pairs,
    with_runs,
)
from feira.llm.spans import merge_spans
from feira.llm.tasks import map_batches
from feira.llm.workspace import MaterializedTable, Workspace, broadcast_if_small
from feira.operators.joins import lookup_join
from feira.storage.frames import materialize

# Maximum candidate positions per minimiser. Larger values mean fewer phrases to sort but more unresolved windows.
_MAX_MINIMISER_WINDOW = 64
_WINDOW_BATCH_SIZE = 1 << 16
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

_ANCHOR_COLUMNS = [
    "first",
    "windows",
    "core_start",
    "core_end",
    "core_length",
    "core_rank",
]
_HULL_COLUMNS = ["hull_length", "hull_rank", "hull_lead"]
_SPANS_SCHEMA = "key binary, start long, end long"


def remove_repeated_spans(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs elsewhere in the corpus.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges, as ``start`` and exclusive ``end``) and the
    ``kept`` bytes. All occurrences are removed, including overlapping ones and those within one text; matches never
    cross text boundaries. Null text is treated as empty. Each input row counts as a separate text and produces one
    output row, even if its id is null or the row is duplicated. Other columns are ignored, and empty input returns
    an empty result.
    """
    df = docs.select(
        "doc_id",
        text_hash_key().alias("key"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    df = lookup_join(df, find_repeated_spans(docs, min_bytes), "key")
    kept_bytes = F.coalesce(_strip_spans(F.col("text"), whole_characters=False), "text")
    n_bytes = F.octet_length("text").cast("long")
    return df.select(
        "doc_id",
        *alias_columns(
            n_bytes=n_bytes, spans=F.coalesce("spans", F.array()), kept=kept_bytes
        ),
    )


def strip_repeated_text(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Strip repeated spans from ``text`` as in ``remove_repeated_spans``, preserving all other columns.

    Partially removed multi-byte characters are dropped entirely, as are rows whose text is completely removed.
    """
    df = docs.select(*alias_columns(key=text_hash_key(), whole=F.struct("*")))
    df = lookup_join(df, find_repeated_spans(docs, min_bytes), "key")
    df = df.withColumn(
        "cut", _strip_spans(F.col("whole.text"), whole_characters=True).cast("string")
    )
    updated_row = F.col("whole").withField("text", F.coalesce("cut", "whole.text"))
    return (
        df.where(~F.col("cut").eqNullSafe(""))
        .select(updated_row.alias("whole"))
        .select("whole.*")
    )


def find_repeated_spans(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``key`` and the ``spans`` to remove for each text that contains repeats."""
    if min_bytes < 2:
        raise ValueError("A repeat must be at least two bytes long.")
    texts = docs.where(F.octet_length("text") >= min_bytes).select(
        text_hash_key().alias("key"), "text"
    )
    with Workspace(docs.sparkSession) as workspace:
        runs = rank_runs(
            workspace,
            build_text_blocks(texts, partial(_parse_phrases, min_bytes), PAIRS_SCHEMA),
        ).rows
        hull_spans = map_batches(runs, _find_repeated_hulls, _SPANS_SCHEMA)
        unresolved_anchors = _store_unresolved_anchors(workspace, runs)
        keys = broadcast_if_small(
            unresolved_anchors.rows.select("key"), 32 * unresolved_anchors.row_count
        )
        unresolved_texts = (
            lookup_join(texts, keys, "key", "semi")
            .distinct()
            .join(unresolved_anchors.rows, "key")
        )
        windows = build_text_blocks(
            unresolved_texts, partial(_build_window_pairs, min_bytes), PAIRS_SCHEMA
        )
        edge_spans = rank_pairs(
            workspace,
            workspace.store(windows).rows,
            partial(_find_repeated_windows, min_bytes),
            _SPANS_SCHEMA,
        )
        spans, metrics = materialize(
            merge_spans(hull_spans.union(edge_spans), ["key"]),
            size=F.sum(32 * (2 + F.size("spans"))),
        )
    return broadcast_if_small(spans, metrics["size"])


def find_minimisers(data: np.ndarray, gram_bytes: int, window_size: int) -> np.ndarray:
    """Return the position of the n-gram with the lowest hash in each sliding window of ``window_size`` positions."""
    min_hashes = sliding_uint64(data) << np.uint64(64 - 8 * gram_bytes)
    min_hashes *= _GOLDEN_RATIO
    # Pack the hash in the high 32 bits and the position in the low 32 bits.
    min_hashes.view("<u4")[::2] = np.arange(len(data), dtype=np.uint32)
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        np.minimum(min_hashes[:-step], min_hashes[step:], out=min_hashes[:-step])
        width += step
    return min_hashes.astype(np.uint32)


def _parse_phrases(min_bytes: int, block: Block) -> pa.RecordBatch:
    """Split a block's texts into phrases and build the core and hull runs for each anchor.

    Each anchor covers ``windows`` consecutive windows starting at byte offset ``first``. A run spans the bytes from
    ``first - lead`` to ``first + reach``.
    """
    data = block.arrays["data"]
    offsets = block.arrays["offsets"]
    minimiser_window = max(1, min(min_bytes // 4, _MAX_MINIMISER_WINDOW))
    gram_bytes = min(8, minimiser_window)
    context_bytes = minimiser_window + gram_bytes - 1
    minimisers = find_minimisers(data, gram_bytes, minimiser_window)
    # A minimiser must not depend on bytes from the next text.
    tail_lengths = np.full(len(offsets) - 1, context_bytes - 1)
    minimisers[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = np.repeat(
        offsets[1:], tail_lengths
    )

    starts = np.union1d(find_run_starts(minimisers), offsets[:-1])
    boundaries = np.union1d(minimisers[starts], offsets)
    text_idx = np.searchsorted(offsets, starts, side="right") - 1
    n_windows = (
        np.minimum(
            np.append(starts[1:], len(data)), offsets[text_idx + 1] - min_bytes + 1
        )
        - starts
    )
    starts = starts[n_windows > 0]
    text_idx = text_idx[n_windows > 0]
    n_windows = n_windows[n_windows > 0]

    anchors = minimisers[starts].astype(np.int64)
    core_ends = minimisers[anchors + min_bytes - (minimiser_window - 1) - context_bytes]
    begin = np.searchsorted(boundaries, np.append(anchors, starts), side="right") - 1
    end = np.searchsorted(
        boundaries, np.append(core_ends, starts + n_windows - 1 + min_bytes)
    )
    starts = np.tile(starts, 2)
    text_idx = np.tile(text_idx, 2)
    runs = {
        "begin": begin,
        "length": end - begin,
        "is_hull": np.arange(len(begin)) >= len(anchors),
        "text": text_idx,
        "first": starts - offsets[text_idx],
        "windows": np.tile(n_windows, 2),
        "lead": starts - boundaries[begin],
        "reach": boundaries[end] - starts,
    }
    phrase_hashes = tuple(
        hash_spans(data, boundaries[:-1], boundaries[1:], seed) for seed in (1, 2)
    )
    return with_runs(replace(block, arrays=runs), phrase_hashes)


def _select_runs(block: Block, hulls: bool) -> dict[str, np.ndarray]:
    mask = block.arrays["is_hull"] == hulls
    names = ("length", "rank", "text", "first", "windows", "lead", "reach")
    return {name: block.arrays[name][mask] for name in names}


def _build_span_batch(
    block: Block, text_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    starts, ends = merge_intervals(text_idx << 32 | starts, text_idx << 32 | ends)
    keys = block.documents.field("key").take(starts >> 32)
    return pa.record_batch(
        {"key": keys, "start": starts & 0xFFFFFFFF, "end": ends & 0xFFFFFFFF}
    )


def _find_repeated_hulls(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for block in map(Block.of, rows.to_struct_array()):
        hull = _select_runs(block, hulls=True)
        yield _build_span_batch(
            block,
            hull["text"],
            hull["first"] - hull["lead"],
            hull["first"] + hull["reach"],
        )


def _find_repeated_core_anchors(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield the anchors with a repeated core. If the hull is unique, all hull columns are set to ``UNIQUE``."""
    for block in map(Block.of, rows.to_struct_array()):
        core, hull = _select_runs(block, hulls=False), _select_runs(block, hulls=True)
        hull_idx = pd.Index(hull["text"] << 32 | hull["first"]).get_indexer(
            core["text"] << 32 | core["first"]
        )
        yield pa.record_batch(
            {
                "key": block.documents.field("key").take(core["text"]),
                "first": core["first"],
                "windows": core["windows"],
                "core_start": core["first"] - core["lead"],
                "core_end": core["first"] + core["reach"],
                "core_length": core["length"],
                "core_rank": core["rank"],
                **{
                    f"hull_{name}": np.append(hull[name], UNIQUE)[hull_idx]
                    for name in ("length", "rank", "lead")
                },
            }
        )


def _store_unresolved_anchors(
    workspace: Workspace, runs: DataFrame
) -> MaterializedTable:
    """Materialize unresolved ``anchors`` per text, plus representatives of the resolved ones that share their core."""
    schema = ", ".join(
        ["key binary", *(f"{name} long" for name in _ANCHOR_COLUMNS + _HULL_COLUMNS)]
    )
    candidates = workspace.store(map_batches(runs, _find_repeated_core_anchors, schema))
    join_keys = ["core_length", "core_rank"]
    is_unresolved = F.col("hull_rank") == UNIQUE
    matches = lookup_join(
        candidates.rows.where(~is_unresolved),
        candidates.rows.where(is_unresolved).select(*join_keys).distinct(),
        join_keys,
        "semi",
    )
    representatives = matches.groupBy(*_HULL_COLUMNS, "windows").agg(
        F.min(F.struct("key", *_ANCHOR_COLUMNS)).alias("example")
    )
    anchors = (
        candidates.rows.where(is_unresolved)
        .select("key", *_ANCHOR_COLUMNS)
        .union(representatives.select("example.*"))
    )
    anchors_by_text = anchors.groupBy("key").agg(
        F.collect_list(F.struct(*_ANCHOR_COLUMNS)).alias("anchors")
    )
    materialized = workspace.store(anchors_by_text)
    candidates.discard()
    return materialized


def _build_window_pairs(min_bytes: int, block: Block) -> pa.RecordBatch:
    """Build the pair to rank for each anchor window: a hash of the bytes flanking its core, and the core's rank."""
    data = block.arrays["data"]
    offsets = block.arrays["offsets"]
    anchors_by_text = block.documents.field("anchors")
    anchors = {
        name: anchors_by_text.flatten().field(name).to_numpy()
        for name in _ANCHOR_COLUMNS
    }
    window_to_anchor = np.repeat(np.arange(len(anchors["windows"])), anchors["windows"])
    text_idx = np.repeat(
        np.arange(len(anchors_by_text)), anchors_by_text.value_lengths().to_numpy()
    )[window_to_anchor]
    starts = concat_ranges(anchors["first"], anchors["windows"])
    flank_hashes = np.zeros(len(starts), np.uint64)
    for chunk_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
        chunk = slice(chunk_start, chunk_start + _WINDOW_BATCH_SIZE)
        base = offsets[text_idx[chunk]]
        anchor_idx = window_to_anchor[chunk]
        flank_hashes[chunk] = hash_spans(
            data, base + starts[chunk], base + anchors["core_start"][anchor_idx], 1
        )
        flank_hashes[chunk] += hash_spans(
            data,
            base + anchors["core_end"][anchor_idx],
            base + starts[chunk] + min_bytes,
            2,
        )
    block = replace(block, arrays={"text": text_idx, "start": starts})
    positions = offsets[text_idx] + starts
    return with_pairs(
        block,
        positions,
        flank_hashes,
        anchors["core_rank"][window_to_anchor],
        anchors["core_length"][window_to_anchor],
    )


def _find_repeated_windows(
    min_bytes: int, block: Block, ranks: np.ndarray
) -> pa.RecordBatch:
    text_idx, starts = (
        block.arrays[name][ranks != UNIQUE] for name in ("text", "start")
    )
    return _build_span_batch(block, text_idx, starts, starts + min_bytes)


def _strip_spans(text: Column, whole_characters: bool) -> Column:
    """Return the bytes outside ``spans``. Rows without spans return null, and their text is not sent to Python."""

    def remove_spans(data: bytes, spans: list[dict]) -> bytes:
        bounds = [
            0,
            *(span[field] for span in spans for field in ("start", "end")),
            len(data),
        ]
        parts = (
            data[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        )
        return b"".join(
            part.decode(errors="ignore").encode() if whole_characters else part
            for part in parts
        )

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist(), strict=True)
        return pa.array(
            [
                remove_spans(data, row_spans) if row_spans else None
                for data, row_spans in rows
            ],
            pa.binary(),
        )

    return remove_spans_udf.asNondeterministic()(
        F.when(F.col("spans").isNotNull(), text.cast("binary")), "spans"
    )
