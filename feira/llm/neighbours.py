"""Exact nearest-neighbour search by inner product, implemented as a block matrix join.

Queries and candidates are hash-partitioned into blocks of bounded size, and each pair of blocks forms a tile. Each tile
multiplies int8 codes to approximate every score within a known quantisation error. Only pairs whose upper bound reaches
the k-th best lower bound are rescored in double precision, so no true neighbour is missed. The per-tile top-k lists are
then combined by a heap merge with bounded fan-in.
"""

import heapq
import math
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.functions.columns import alias_columns
from feira.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
)
from feira.llm.tasks import map_batches, add_package_to_worker_path

MERGE_FAN_IN = 64

_QUERY_BATCH_SIZE = 128
_NEIGHBOURS_SCHEMA = (
    "query_id long, part long, nearest array<struct<score: double, vec_id: long>>"
)


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = 8192
) -> DataFrame:
    """Return the top ``k`` candidates by inner product for each query, as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id, and gets
    all candidates if there are fewer than ``k``. Ties go to the smaller id. Rows with a null id are dropped, as are
    vectors that are null, empty, all zero or contain a null or non-finite value. Duplicate ids keep the greatest
    vector. Only vectors of the same dimension are compared. If either input is empty, so is the result.
    """
    add_package_to_worker_path(queries.sparkSession)
    num_query_blocks, num_parts = (
        max(1, math.ceil(df.count() / block_rows)) for df in (queries, candidates)
    )
    tiled_queries = (
        _filter_valid_vectors(queries)
        .withColumn("row", _block_id(num_query_blocks))
        .withColumn("part", _explode_block_ids(num_parts))
    )
    tiled_candidates = (
        _filter_valid_vectors(candidates)
        .withColumn("part", _block_id(num_parts))
        .withColumn("row", _explode_block_ids(num_query_blocks))
    )
    tile_keys = ["row", "part", "dimensions"]
    tiles = tiled_queries.groupBy(*tile_keys).cogroup(
        tiled_candidates.groupBy(*tile_keys)
    )
    neighbours = tiles.applyInArrow(
        lambda left, right: _search_tile(left, right, k), _NEIGHBOURS_SCHEMA
    )
    while num_parts > 1:
        neighbours = _merge_neighbour_lists(neighbours, k)
        num_parts = math.ceil(num_parts / MERGE_FAN_IN)
    ranked = neighbours.select(
        "query_id", F.posexplode("nearest").alias("place", "found")
    )
    return ranked.select(
        "query_id", (F.col("place") + 1).alias("rank"), "found.vec_id", "found.score"
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    df = df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    deduped = df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )
    return deduped.withColumn("dimensions", F.size("embedding"))


def _block_id(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_blocks - 1)))


class Quantised(NamedTuple):
    """Int8-quantised vectors, where ``vector = scale * (code + residual)``, with the code and residual norms."""

    codes: np.ndarray
    scales: np.ndarray
    code_norms: np.ndarray
    rest_norms: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantised":
        max_abs = np.abs(vectors).max(axis=1)
        scaled = vectors / max_abs[:, None] * 127
        codes = np.rint(scaled)
        # Add a small margin to cover floating-point rounding error.
        residual_norms = np.linalg.norm(scaled - codes, axis=1) + 1e-6
        return cls(
            codes.astype(np.int8),
            max_abs / 127,
            np.linalg.norm(codes, axis=1),
            residual_norms,
        )


def score_bounds(left: Quantised, right: Quantised) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on all pairwise inner products, using the Cauchy-Schwarz inequality."""
    # BLAS has no integer matrix multiplication, so use a float type that represents these integers exactly.
    exact_dtype = np.float32 if left.codes.shape[1] * 127**2 < 2**24 else np.float64
    products = left.codes.astype(exact_dtype) @ right.codes.astype(exact_dtype).T
    errors = np.outer(left.code_norms + left.rest_norms, right.rest_norms)
    errors += np.outer(left.rest_norms, right.code_norms)
    scales = np.outer(left.scales, right.scales)
    return (products - errors) * scales, (products + errors) * scales


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    empty = np.zeros(0, np.int64)
    batches = [_build_neighbour_batch(empty, 0, empty, empty.astype(float), empty)]
    if len(queries) and len(candidates):
        batches += _top_k_in_tile(
            *_to_matrix(queries),
            *_to_matrix(candidates),
            candidates["part"][0].as_py(),
            k
        )
    return pa.Table.from_batches(batches)


def _to_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = (
        table["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64)
    )
    return table["vec_id"].to_numpy(), vectors.reshape(len(table), -1)


def _top_k_in_tile(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    part: int,
    k: int,
) -> Iterator[pa.RecordBatch]:
    quantised = Quantised.of(vectors)
    kth = max(len(ids) - k, 0)
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
        lower, upper = score_bounds(Quantised.of(queries[batch_slice]), quantised)
        is_self_match = query_ids[batch_slice, None] == ids
        lower[is_self_match] = -np.inf
        is_pruned = upper < np.partition(lower, kth, axis=1)[:, kth, None]
        query_indices, candidate_indices = np.nonzero(~(is_pruned | is_self_match))
        # Sum in dimension order so that identical vectors get identical scores in every tile.
        scores = np.zeros(len(query_indices))
        for query_values, candidate_values in zip(
            queries[batch_slice].T, vectors.T, strict=True
        ):
            scores += query_values[query_indices] * candidate_values[candidate_indices]
        counts = np.bincount(query_indices, minlength=len(is_self_match))
        top_k_counts = np.minimum(counts, k)
        top_k = np.lexsort((ids[candidate_indices], -scores, query_indices))[
            concat_ranges(lengths_to_offsets(counts)[:-1], top_k_counts)
        ]
        yield _build_neighbour_batch(
            query_ids[batch_slice],
            part,
            top_k_counts,
            scores[top_k],
            ids[candidate_indices[top_k]],
        )


def _build_neighbour_batch(
    query_ids: np.ndarray,
    part: int,
    counts: np.ndarray,
    scores: np.ndarray,
    ids: np.ndarray,
) -> pa.RecordBatch:
    nearest = to_list_array(
        to_struct_array(score=scores, vec_id=ids), lengths_to_offsets(counts)
    )
    return pa.record_batch(
        {
            "query_id": query_ids,
            "part": np.full(len(query_ids), part),
            "nearest": nearest,
        }
    )


def _merge_neighbour_lists(found: DataFrame, k: int) -> DataFrame:
    """Merge each query's neighbour lists from up to ``MERGE_FAN_IN`` parts into a single top-k list."""

    def merge(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(batch), _QUERY_BATCH_SIZE):
            rows = batch.slice(start, _QUERY_BATCH_SIZE)
            merged = [
                list(
                    islice(
                        heapq.merge(
                            *sorted_lists,
                            key=lambda hit: (-hit["score"], hit["vec_id"])
                        ),
                        k,
                    )
                )
                for sorted_lists in rows["lists"].to_pylist()
            ]
            nearest = pa.array(merged, rows["lists"].type.value_type)
            yield rows.select(["query_id", "part"]).append_column("nearest", nearest)

    groups = found.groupBy(
        "query_id", *alias_columns(part=F.floor(F.col("part") / MERGE_FAN_IN))
    )
    return map_batches(
        groups.agg(F.collect_list("nearest").alias("lists")), merge, _NEIGHBOURS_SCHEMA
    )
