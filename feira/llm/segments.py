"""Word shingle sets, partitioned into segments for the pigeonhole filter of the Jaccard similarity join.

Sets whose sizes fall between the same two powers of two form a size band. Each band partitions the shingle hash
space into equal ranges, called segments. A pair is matched in the band of its larger set, so each set is assigned
to its own band and to every higher band that could contain a match.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np

from feira.llm.arrays import (
    mix64,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    hash_to_partition,
)
from feira.llm.blocks import Block


@dataclass(frozen=True)
class Segments:
    """Segments of each (set, band) entry. ``offsets`` indexes into ``signatures`` and ``filled``.

    A signature is the sum of a segment's shingle hashes plus a salt, so a shingle can be deleted by subtraction.
    ``distances`` holds the maximum symmetric difference size between each entry and a match in its band.
    """

    sets: np.ndarray
    bands: np.ndarray
    distances: np.ndarray
    offsets: np.ndarray
    signatures: np.ndarray
    filled: np.ndarray
    shingles: np.ndarray
    segment_of_shingle: np.ndarray


def get_size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the exponent of the smallest power of two greater than or equal to each size."""
    return np.frexp(np.maximum(sizes - 1, 0))[1].astype(np.int64)


@dataclass(frozen=True)
class Similarity:
    shingle_words: int
    threshold: Fraction

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the exact shingle set of a text. On bytes, ``lower`` and ``split`` handle only ASCII."""
        words = text.lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            )
        )

    def is_met(self, intersection_size: int, union_size: int) -> bool:
        return (
            union_size > 0
            and intersection_size * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def distance(self, combined_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size for two similar sets with the given combined size."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return combined_size * (denominator - numerator) // (denominator + numerator)

    def largest_partner(self, sizes: np.ndarray, max_overlap: np.ndarray) -> np.ndarray:
        """Return the maximum size of a match sharing at most ``max_overlap`` shingles, or 0 if none is possible."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (max_overlap * (denominator + numerator) // numerator - sizes) * (
            max_overlap * denominator >= sizes * numerator
        )

    def hashed_sets(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text in a word block, with their offsets."""
        words = block.arrays["vocabulary"][block.arrays["words"]]
        word_offsets = block.arrays["offsets"]
        word_counts = np.diff(word_offsets)
        shingle_counts = np.maximum(
            word_counts - self.shingle_words + 1, word_counts > 0
        )
        starts = concat_ranges(word_offsets[:-1], shingle_counts)
        text_ends = np.repeat(word_offsets[1:], shingle_counts)
        shingles = np.zeros(len(starts), np.uint64)
        for shift in range(self.shingle_words):
            shingles = mix64(
                shingles
                + words.take(starts + shift, mode="clip") * (starts + shift < text_ends)
            )
        offsets = lengths_to_offsets(shingle_counts)
        for start, end in pairwise(offsets):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        distinct_indices = np.flatnonzero(is_first)
        return shingles[distinct_indices[:-1]], np.searchsorted(
            distinct_indices, offsets
        )

    def segments(
        self,
        shingles: np.ndarray,
        set_offsets: np.ndarray,
        segment_factor: float,
        band_masks: np.ndarray | None = None,
    ) -> Segments:
        """Partition each set into segments for all of its bands, or only those enabled in its bitmask.

        Each band gets ``segment_factor`` times the segments the pigeonhole principle requires for exact matches alone.
        """
        set_sizes = np.diff(set_offsets)
        max_match_sizes = self.largest_partner(set_sizes, set_sizes)
        band_counts = (
            get_size_band(max_match_sizes) - get_size_band(set_sizes) + 1
        ) * (set_sizes > 0)
        set_indices = get_parent_indices(lengths_to_offsets(band_counts))
        bands = concat_ranges(get_size_band(set_sizes), band_counts)
        if band_masks is not None:
            is_enabled = band_masks[set_indices] >> bands & 1 == 1
            set_indices = set_indices[is_enabled]
            bands = bands[is_enabled]

        sizes = set_sizes[set_indices]
        segment_counts = np.ceil(
            segment_factor * (self.distance(2 << bands) + 1)
        ).astype(np.int64)
        offsets = lengths_to_offsets(segment_counts)
        entry_shingles = shingles[concat_ranges(set_offsets[set_indices], sizes)]
        segment_indices = np.repeat(offsets[:-1], sizes) + hash_to_partition(
            entry_shingles, np.repeat(segment_counts, sizes)
        )
        signatures = mix64(concat_ranges(bands << 40, segment_counts))
        np.add.at(signatures, segment_indices, entry_shingles)
        filled = np.zeros(len(signatures), bool)
        filled[segment_indices] = True
        distances = self.distance(
            sizes + np.minimum(max_match_sizes[set_indices], 1 << bands)
        )
        return Segments(
            set_indices,
            bands,
            distances,
            offsets,
            signatures,
            filled,
            entry_shingles,
            segment_indices,
        )
