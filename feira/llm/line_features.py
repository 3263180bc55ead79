"""Language-independent numeric features for lines of text, computed without word lists."""

import numpy as np
import pandas as pd
import pyarrow as pa

from feira.llm.arrays import (
    to_ragged_bytes,
    hash_spans,
    mix64,
    get_parent_indices,
    split_words,
    sum_sequences,
)

_BYTE_CLASSES = (
    "symbol",
    "lower",
    "upper",
    "digit",
    "space",
    "punctuation",
    "non_ascii",
)
_BYTE_CLASS_LOOKUP = np.zeros(256, np.uint8)
for _kind, _members in {
    "lower": range(ord("a"), ord("z") + 1),
    "upper": range(ord("A"), ord("Z") + 1),
    "digit": b"0123456789",
    "space": b" \t\n\v\f\r",
    "punctuation": b".,;:?'\"-()",
    "non_ascii": range(0x80, 0x100),
}.items():
    _BYTE_CLASS_LOOKUP[list(_members)] = _BYTE_CLASSES.index(_kind)

_SHORT_WORD_BYTES = 3
_SHORT_TEXT_BYTES = 100


def extract_line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per line, the line lengths, and the offsets of each text's lines.

    Lines are split on line feeds. Lengths are in bytes and include the terminator, so an empty text is one line of
    length 1.
    """
    data, text_offsets = to_ragged_bytes(texts)
    data = np.insert(data, text_offsets[1:], ord("\n"))
    text_offsets = text_offsets + np.arange(len(text_offsets))
    line_bounds = np.append(0, np.flatnonzero(data == ord("\n")) + 1)
    offsets = np.searchsorted(line_bounds, text_offsets)
    lengths = np.diff(line_bounds)
    text_indices = get_parent_indices(offsets)
    text_bytes = np.diff(text_offsets)[text_indices]
    salts = mix64(text_indices)

    bin_indices = (
        np.repeat(np.arange(len(lengths)) * len(_BYTE_CLASSES), lengths)
        + _BYTE_CLASS_LOOKUP[data]
    )
    class_counts = np.bincount(
        bin_indices, minlength=len(lengths) * len(_BYTE_CLASSES)
    ).reshape(-1, len(_BYTE_CLASSES))
    features = [
        *(class_counts / lengths[:, None]).T,
        np.log(lengths),
        np.log(text_bytes),
        np.exp(-text_bytes / _SHORT_TEXT_BYTES),
        _BYTE_CLASS_LOOKUP[data[line_bounds[:-1]]] == _BYTE_CLASSES.index("upper"),
        np.isin(data[line_bounds[1:] - 2], list(b'.?!"')),
        _is_duplicate(hash_spans(data, line_bounds[:-1], line_bounds[1:]) ^ salts),
        *_extract_word_features(data, line_bounds, salts),
    ]
    return np.column_stack(features), lengths, offsets


def _extract_word_features(
    data: np.ndarray, line_bounds: np.ndarray, salts: np.ndarray
) -> list[np.ndarray]:
    """Return word-level features for each line.

    These are the log-scaled mean word length and the fractions of words that are short, repeat the previous word,
    or complete a bigram seen earlier in the same text.
    """
    words, offsets = split_words(data, line_bounds)
    word_bytes, word_bounds = to_ragged_bytes(words)
    lengths = np.diff(word_bounds)
    counts = np.diff(offsets)
    word_salts = np.repeat(salts, counts)
    hashes = hash_spans(word_bytes, word_bounds[:-1], word_bounds[1:]) ^ word_salts
    previous_hashes = np.zeros_like(hashes)
    previous_hashes[1:] = np.where(word_salts[1:] == word_salts[:-1], hashes[:-1], 0)
    masks = (
        lengths <= _SHORT_WORD_BYTES,
        hashes == previous_hashes,
        _is_duplicate(mix64(previous_hashes) + hashes),
    )
    return [
        np.log1p(sum_sequences(lengths, offsets) / np.maximum(counts, 1)),
        *(sum_sequences(m, offsets) / (counts + 1) for m in masks),
    ]


def _is_duplicate(hashes: np.ndarray) -> np.ndarray:
    return pd.Index(hashes).duplicated()
