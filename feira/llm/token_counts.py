"""Compute exact BPE token counts with vectorised, rank-synchronous merges.

Each task stores its pre-tokens as one ragged array of symbols. In each iteration, all sequences merge their own
lowest-ranked pair at once, and sequences with no mergeable pair leave the active set. Only the final symbol count
is kept. No shuffle is needed, and each worker caches counts by word to avoid repeating merges.
"""

import json
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.functions.columns import alias_columns
from feira.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    sum_sequences,
)
from feira.llm.tasks import WordCache, apply_to_text
from feira.llm.vocabularies import load_tokenizer, split_word_chunks

_NO_MERGE = np.iinfo(np.int32).max


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each full text, using a byte-level BPE ``tokenizer.json``.

    No BOS or EOS token is added, and a special token within a text counts as one token. Null or empty texts have
    zero bytes and zero tokens. Each input row produces one output row, even if its id is null or duplicated. Other
    columns are ignored, and empty input produces an empty result.
    """
    n_tokens = apply_to_text(docs.sparkSession, TokenCounter(tokenizer_path), "long")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", *alias_columns(n_bytes=n_bytes, n_tokens=n_tokens))


class MergeTable:
    """The merge rules of a BPE model, indexed by pairs of symbol ids."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]):
        pairs = np.array(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
            np.int64,
        )
        self._ranks = np.argsort(pairs).astype(np.int32)
        self._pairs = pairs[self._ranks]
        self._merged = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )

    def surviving(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the number of symbols left in each non-empty sequence after all applicable merges."""
        counts = lengths.copy()
        active = np.arange(len(lengths))
        ranks = self._rank(symbols, np.roll(symbols, -1))
        while len(active):
            lengths = counts[active]
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            keep_mask = np.repeat(min_ranks != _NO_MERGE, lengths)
            merge_positions = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )
            counts[active] -= np.diff(np.searchsorted(merge_positions, offsets))
            symbols[merge_positions] = self._merged[ranks[merge_positions]]
            ranks[merge_positions] = -1
            keep_mask[merge_positions + 1] = False
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            active = active[min_ranks != _NO_MERGE]
            new_symbol_positions = np.flatnonzero(ranks < 0)
            stale_positions = np.concatenate(
                [new_symbol_positions - 1, new_symbol_positions]
            )
            ranks[stale_positions] = self._rank(
                symbols[stale_positions], symbols.take(stale_positions + 1, mode="wrap")
            )
        return counts

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _NO_MERGE)


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of consecutive positions (as in "aaaa"), starting with the first."""
    run_starts = find_run_starts(positions - np.arange(len(positions)))
    return positions[
        concat_ranges(0, np.diff(run_starts, append=len(positions))) % 2 == 0
    ]


class TokenCounter:
    """Counts tokens, using the tokenizer for normalisation and pre-tokenisation and ``MergeTable`` for merges."""

    def __init__(self, tokenizer_path: str):
        tokenizer = load_tokenizer(tokenizer_path)
        config = json.loads(tokenizer.to_str())
        _require_plain_byte_bpe(config)
        model = config["model"]
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._merges = MergeTable(model["vocab"], model["merges"])
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        # Byte-level pre-tokens represent each byte as a character below U+0200.
        self._inner_symbol, self._last_symbol = (
            np.array(
                [
                    model["vocab"].get(chr(code_point) + suffix, -1)
                    for code_point in range(0x200)
                ],
                np.int32,
            )
            for suffix in ("", model["end_of_word_suffix"] or "")
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        chunks, offsets = split_word_chunks(texts)
        return pa.array(sum_sequences(self._counts(chunks).to_numpy(), offsets))

    @cached_property
    def _counts(self) -> WordCache:
        return WordCache(self._count_chunks)

    def _count_chunks(self, chunks: pa.Array) -> pa.Array:
        pre_tokens, offsets, special_counts = [], [0], []
        for chunk in chunks.cast(pa.large_string()).to_pylist():
            parts = self._special.split(chunk)
            for part in parts:
                normalized = (
                    self._normalizer.normalize_str(part)
                    if self._normalizer is not None
                    else part
                )
                pre_tokens.extend(
                    token
                    for token, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                )
            offsets.append(len(pre_tokens))
            special_counts.append(len(parts) - 1)
        lengths = np.fromiter(map(len, pre_tokens), np.int64)
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-16-le"), "<u2")
        symbols = self._inner_symbol[code_points]
        last_positions = np.cumsum(lengths) - 1
        symbols[last_positions] = self._last_symbol[code_points[last_positions]]
        bpe_counts = sum_sequences(
            self._merges.surviving(symbols, lengths), np.array(offsets)
        )
        return pa.array(bpe_counts + np.array(special_counts, np.int64))


def _require_plain_byte_bpe(config: dict) -> None:
    model = config["model"]
    has_unsupported_options = any(
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ) or any(
        token[flag]
        for token in config["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip", "normalized")
    )
    if (
        model["type"] != "BPE"
        or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
        or has_unsupported_options
    ):
        raise ValueError(
            "Token counts need a deterministic byte-level BPE tokenizer with plain special tokens."
        )
