"""Ragged NumPy array helpers for processing batches of texts or sequences within a task.

A ragged array is stored as flat values plus ``offsets``: sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=offsets[1:])
    return offsets


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_sequences(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence. Empty sequences sum to 0."""
    dtype = np.int64 if values.dtype.kind in "bi" else values.dtype
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices at which any column changes value, including the first index."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ``[start, end)`` intervals and return their sorted starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.ones(len(starts) + 1, bool)
    gaps[1:-1] = starts[1:] > ends[:-1]
    return starts[gaps[:-1]], ends[gaps[1:]]


def group_indices_by_value(values: np.ndarray) -> list[np.ndarray]:
    """Group indices by value, in ascending value order. Used to vectorise each step across all sequences."""
    order = np.argsort(values, kind="stable")
    return np.split(order, find_run_starts(values[order]))[1:]


def to_ragged_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow string or binary array to flat bytes and offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_ragged_values(sequences: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert a numeric Arrow list array to flat values and offsets. Null lists are treated as empty."""
    lengths = sequences.value_lengths().fill_null(0).to_numpy()
    return sequences.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def to_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray | list[int]
) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace. Return the words and each text's offsets into them."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_start = np.append(True, ~in_word)
    is_start[offsets] = True
    is_start = is_start[:-1] & in_word
    word_bytes = data[in_word]
    words = to_binary_array(
        word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
    )
    return words, np.searchsorted(np.flatnonzero(is_start), offsets)


def split_before(
    data: np.ndarray, offsets: np.ndarray, is_start: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly before each flagged byte. Return the chunks and each text's offsets into them."""
    is_start = np.append(is_start, True)
    is_start[offsets] = True
    chunk_offsets = np.flatnonzero(is_start)
    return to_binary_array(data, chunk_offsets), np.searchsorted(chunk_offsets, offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_to_partition(
    hashes: np.ndarray, num_partitions: np.ndarray | int
) -> np.ndarray:
    """Map each hash to one of ``num_partitions`` equal-width ranges. The mapping preserves sort order."""
    return (
        ((hashes >> 32) * np.asarray(num_partitions).astype(np.uint64)) >> 32
    ).astype(np.int64)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte position, zero-padded past the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def hash_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return a 64-bit hash of each ``data[start:end]``. Different seeds give independent hashes."""
    lengths = ends - starts
    lane_counts = (lengths + 7) // 8
    offsets = lengths_to_offsets(lane_counts)
    lane_indices = concat_ranges(0, lane_counts)
    lanes = sliding_uint64(data)[np.repeat(starts, lane_counts) + 8 * lane_indices]
    non_empty = lane_counts > 0
    lanes[offsets[1:][non_empty] - 1] <<= (-lengths[non_empty] % 8 * 8).astype(
        np.uint64
    )
    lanes ^= mix64(np.arange(lane_counts.max(initial=0)) + (seed << 32))[lane_indices]
    return mix64(sum_sequences(mix64(lanes), offsets) + lengths.astype(np.uint64))
