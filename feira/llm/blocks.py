"""Pack documents into blocks: Spark rows that each hold a few megabytes of text as compressed NumPy arrays.

Blocks avoid the overhead of one row per item for operators that keep per-word or per-byte state between steps.
Repeated keys are also pre-aggregated within each block, so a key is shuffled at most once per block.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.llm.arrays import to_ragged_bytes, hash_spans, to_list_array, split_words
from feira.llm.tasks import SLICE_BYTES, add_package_to_worker_path, slice_by_size
from feira.llm.workspace import MaterializedTable, Workspace


def squeeze(values: np.ndarray) -> bytes:
    """Split an integer array into byte planes and compress them with Zstandard.

    Small or sorted values compress well in this layout. All-zero high-order planes are omitted.
    """
    unsigned = np.ascontiguousarray(values).view(f"<u{values.itemsize}")
    byte_width = max(1, (int(unsigned.max(initial=0)).bit_length() + 7) // 8)
    planes = np.ascontiguousarray(
        unsigned.view(np.uint8).reshape(-1, values.itemsize)[:, :byte_width].T
    )
    return (
        values.dtype.str.encode()
        + bytes([byte_width])
        + zstandard.compress(planes.ravel(), 1)
    )


def expand(squeezed: bytes) -> np.ndarray:
    dtype = np.dtype(squeezed[:3].decode())
    planes = np.frombuffer(zstandard.decompress(squeezed[4:]), np.uint8).reshape(
        squeezed[3], -1
    )
    values = np.zeros((planes.shape[1], dtype.itemsize), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view(dtype).ravel()


@dataclass(frozen=True)
class Block:
    """A batch of documents. ``documents`` holds their non-text columns, in the same order as the arrays."""

    number: int
    documents: pa.StructArray
    arrays: dict[str, np.ndarray]

    @classmethod
    def of(cls, row: pa.StructScalar) -> "Block":
        arrays = {name: expand(values) for name, values in row["arrays"].as_py()}
        return cls(row["block"].as_py(), row["documents"].values, arrays)

    def as_row(self, **extra_columns: pa.Array | list) -> pa.RecordBatch:
        arrays = [(name, squeeze(values)) for name, values in self.arrays.items()]
        columns = {
            "block": [self.number],
            "documents": to_list_array(self.documents, [0, len(self.documents)]),
            "arrays": pa.array([arrays], pa.map_(pa.string(), pa.binary())),
        }
        return pa.record_batch(columns | extra_columns)


def build_text_blocks(
    docs: DataFrame,
    transform: Callable[[Block], pa.RecordBatch],
    extra_schema: str,
    block_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Pack rows into blocks that store ``text`` as ``data`` and ``offsets`` arrays, and apply ``transform`` to each.

    Block IDs depend on the partitioning, so the result must be materialized before it is reused.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for row_slice in slice_by_size(
                pc.binary_length(batch["text"]), block_bytes
            ):
                data, offsets = to_ragged_bytes(batch["text"][row_slice])
                documents = batch[row_slice].drop_columns("text").to_struct_array()
                yield transform(
                    Block(
                        next(block_ids), documents, {"data": data, "offsets": offsets}
                    )
                )

    add_package_to_worker_path(docs.sparkSession)
    document_schema = docs.drop("text").schema.simpleString()
    schema = f"block long, documents array<{document_schema}>, arrays map<string, binary>, {extra_schema}"
    return docs.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        pack_partition, schema
    )


def store_word_blocks(
    workspace: Workspace, docs: DataFrame, block_bytes: int = 2 * SLICE_BYTES
) -> MaterializedTable:
    """Lowercase A-Z, tokenise on ASCII whitespace and materialize the result as blocks.

    Each block has the arrays ``vocabulary`` (a hash of each distinct word), ``words`` (indices into it) and
    ``offsets``. The table's ``facts["words"]`` is the total word count.
    """

    def tokenise(block: Block) -> pa.RecordBatch:
        lowercased = np.frombuffer(block.arrays["data"].tobytes().lower(), np.uint8)
        words, offsets = split_words(lowercased, block.arrays["offsets"])
        encoded = words.dictionary_encode()
        vocab_bytes, vocab_offsets = to_ragged_bytes(encoded.dictionary)
        vocabulary = hash_spans(vocab_bytes, vocab_offsets[:-1], vocab_offsets[1:])
        arrays = {
            "vocabulary": vocabulary,
            "words": encoded.indices.to_numpy(),
            "offsets": offsets,
        }
        return Block(block.number, block.documents, arrays).as_row(words=[len(words)])

    blocks = build_text_blocks(docs, tokenise, "words long", block_bytes)
    return workspace.store(blocks, words=F.coalesce(F.sum("words"), F.lit(0)))
