"""Store a corpus as one stream of token ids, bit-packed at the fixed width its vocabulary requires.

The stream is a folder of two tables, so writes are protected by Spark's commit protocol on any file system:

- ``blocks``: one file per shard, one row per batch of whole documents. ``packed`` holds the ids, ``bits`` bits each,
  least significant bit first and with no padding between them. ``offset`` is the block's token offset within its
  shard, and ``doc_ids`` and ``doc_lengths`` identify the documents and their boundaries.
- ``shards``: the global token offset of each shard, ``shard_start``. This table is written last.

Id ``i`` of a block starts at bit ``i * bits``, which allows random access without unpacking other ids.
"""

import os
import zlib
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feira.functions.columns import alias_columns
from feira.llm.arrays import (
    to_ragged_bytes,
    sliding_uint64,
    to_list_array,
    lengths_to_offsets,
    to_ragged_values,
)
from feira.llm.tasks import (
    WordCache,
    map_batches,
    add_package_to_worker_path,
    slice_by_size,
)
from feira.llm.vocabularies import (
    join_word_chunks,
    load_tokenizer,
    get_token_byte_lengths,
    split_word_chunks,
)
from feira.llm.workspace import LARGE_ROW_OPTIONS

_BLOCKS_SCHEMA = "shard int, offset long, n_ids long, bits int, doc_ids array<long>, doc_lengths array<long>, packed binary"
_SHARDS_SCHEMA = "shard int, shard_start long"


def write_token_files(
    docs: DataFrame, tokenizer_path: str, folder: str, end_id: int
) -> None:
    """Encode each full text, append ``end_id``, and write the ids to a new folder, ordered by ``doc_id``.

    A null or empty text is encoded as just ``end_id``. Every row is written: null ids sort first, and ties are
    broken by a hash of the text. Other columns are ignored, and empty input produces an empty stream.
    """
    spark = docs.sparkSession
    add_package_to_worker_path(spark)
    encoder = spark.sparkContext.broadcast(Encoder(tokenizer_path, end_id))

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in batches:
            for row_slice in slice_by_size(pc.binary_length(batch["text"])):
                ids, lengths = encoder.value(batch["text"][row_slice])
                yield pa.record_batch(
                    {
                        "shard": pa.array(
                            [TaskContext.get().partitionId()], pa.int32()
                        ),
                        "offset": [offset],
                        "n_ids": [len(ids)],
                        "bits": pa.array([encoder.value.bits], pa.int32()),
                        "doc_ids": to_list_array(
                            batch["doc_id"][row_slice], [0, len(lengths)]
                        ),
                        "doc_lengths": to_list_array(lengths, [0, len(lengths)]),
                        "packed": [pack_ids(ids, encoder.value.bits)],
                    }
                )
                offset += len(ids)

    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    cleaned_docs = docs.select(
        *alias_columns(doc_id=F.col("doc_id").cast("long"), text=text)
    )
    blocks = cleaned_docs.orderBy("doc_id", F.xxhash64("text")).mapInArrow(
        pack_shard, _BLOCKS_SCHEMA
    )
    blocks.write.options(**LARGE_ROW_OPTIONS).parquet(
        f"{folder}/blocks", compression="none"
    )

    # The unpartitioned window, like the broadcast in _blocks, holds only one row per write task.
    shard_sizes = (
        spark.read.schema(_BLOCKS_SCHEMA)
        .parquet(f"{folder}/blocks")
        .groupBy("shard")
        .agg(F.sum("n_ids").alias("size"))
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{folder}/shards"
    )


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    ``ids_crc32`` is the checksum of the unpacked ids as little-endian 32-bit integers. Audits need only the
    checksum, and can omit the ids with ``with_ids=False``.
    """

    def unpack_documents(blocks: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for block in blocks.to_struct_array():
            offsets = lengths_to_offsets(block["doc_lengths"].values.to_numpy())
            ids = unpack_ids(
                block["packed"].as_buffer(), block["bits"].as_py(), 0, offsets[-1]
            )
            columns = {
                "doc_id": block["doc_ids"].values,
                "start": block["start"].as_py() + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids_crc32": [
                    zlib.crc32(ids[start:end].astype("<u4"))
                    for start, end in pairwise(offsets)
                ],
            }
            yield pa.record_batch(
                columns | {"ids": to_list_array(ids, offsets)} if with_ids else columns
            )

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (
        ", ids array<int>" if with_ids else ""
    )
    return map_batches(_blocks(spark, folder), unpack_documents, schema)


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the ids at positions ``[start, stop)``, as one row of ``start`` and ``ids`` per overlapping block.

    Other shards and row groups are pruned using Parquet statistics, and only the requested ids are unpacked.
    """

    def unpack_range(blocks: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for block in blocks.to_struct_array():
            block_start = block["start"].as_py()
            local_start = max(start - block_start, 0)
            local_stop = min(stop - block_start, block["n_ids"].as_py())
            ids = unpack_ids(
                block["packed"].as_buffer(),
                block["bits"].as_py(),
                local_start,
                max(local_start, local_stop),
            )
            yield pa.record_batch(
                {
                    "start": [block_start + local_start],
                    "ids": to_list_array(ids, [0, len(ids)]),
                }
            )

    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{folder}/shards")
    boundary_shards = (
        F.max(F.when(F.col("shard_start") <= position, F.struct(*shards.columns)))
        for position in (start, stop - 1)
    )
    (first_shard, _), (last_shard, last_shard_start) = (
        shard or (0, 0) for shard in shards.agg(*boundary_shards).first()
    )
    blocks = (
        _blocks(spark, folder)
        .filter(F.col("shard").between(first_shard, last_shard))
        .filter(
            (F.col("shard") < last_shard) | (F.col("offset") < stop - last_shard_start)
        )
        .filter(F.col("start") + F.col("n_ids") > start)
    )
    return map_batches(
        blocks.select("start", "n_ids", "bits", "packed"),
        unpack_range,
        "start long, ids array<int>",
    )


def _blocks(spark: SparkSession, folder: str) -> DataFrame:
    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{folder}/shards")
    blocks = (
        spark.read.schema(_BLOCKS_SCHEMA)
        .parquet(f"{folder}/blocks")
        .join(F.broadcast(shards), "shard")
    )
    return blocks.withColumn("start", F.col("shard_start") + F.col("offset"))


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids into ``bits`` bits each, least significant bit first, zero-padding the last byte."""
    bit_matrix = np.unpackbits(
        ids.astype("<u4").view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
    return np.packbits(bit_matrix[:, :bits], bitorder="little").tobytes()


def unpack_ids(
    packed: bytes | pa.Buffer, bits: int, start: int, stop: int
) -> np.ndarray:
    """Unpack the ids at positions ``[start, stop)`` of a block, reading only the bytes in that range."""
    first_byte = start * bits // 8
    data = np.frombuffer(packed, np.uint8)[first_byte : (stop * bits + 7) // 8]
    bit_offsets = np.arange(start, stop) * bits - 8 * first_byte
    return (
        sliding_uint64(data)[bit_offsets >> 3].view(np.int64) >> (bit_offsets & 7)
        & (1 << bits) - 1
    ).astype(np.int32)


class Encoder:
    """Encodes texts into a flat array of ids, calling the tokenizer only for words this worker has not cached."""

    def __init__(self, tokenizer_path: str, end_id: int):
        self._tokenizer = load_tokenizer(tokenizer_path)
        self._token_bytes = get_token_byte_lengths(self._tokenizer)
        self._end_id = end_id
        self.bits = max(end_id, 1, *self._tokenizer.get_vocab().values()).bit_length()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the number of ids per text."""
        chunks, chunk_offsets = split_word_chunks(texts)
        ids, id_offsets = to_ragged_values(self._ids(chunks))
        offsets = id_offsets[chunk_offsets]
        return np.insert(ids, offsets[1:], self._end_id), np.diff(offsets) + 1

    @cached_property
    def _ids(self) -> WordCache:
        return WordCache(self._encode_chunks)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode chunks, concatenating them to amortise per-call overhead where the ids can be split again."""
        if self._token_bytes is None:
            return self._encode_each(chunks)
        ids = self._encode_each(join_word_chunks(chunks)).flatten()
        token_offsets = lengths_to_offsets(self._token_bytes[ids.to_numpy()])
        return to_list_array(
            ids, np.searchsorted(token_offsets, to_ragged_bytes(chunks)[1])
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        # A task has one core, but by default the tokenizers library starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = self._tokenizer.encode_batch_fast(
            texts.cast(pa.large_string()).to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
