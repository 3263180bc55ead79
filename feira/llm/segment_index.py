"""Executor-side operations of the Jaccard join, applied to word blocks and candidate text pairs."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from feira.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    sum_sequences,
)
from feira.llm.blocks import Block
from feira.llm.segments import Segments, Similarity, get_size_band
from feira.llm.tally import KeyCounts

SCREENED_SCHEMA = "doc_id long, key binary, n_shingles long, digest binary, bands long"
LEADING_SCHEMA = "doc_id long, size long, limit long, signature long"
POSTINGS_SCHEMA = (
    f"{LEADING_SCHEMA}, whole boolean, band long, segment long, spare long"
)
SKETCHES_SCHEMA = "doc_id long, size long, limit long, band long, sketch array<long>"
LINKS_SCHEMA = "doc_id long, other_id long, shared long, total long"

# The prefilter does not use deletion neighbourhoods, so it needs more segments than the index to have any slack.
_SCREEN_SURPLUS = 1.3

_LEADING_SEGMENTS = 16
_SKETCH_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class SegmentIndex:
    similarity: Similarity

    def whole_segments(self, block: Block) -> tuple[np.ndarray, bool]:
        segments = self.similarity.segments(
            *self.similarity.hashed_sets(block), _SCREEN_SURPLUS
        )
        return segments.signatures[segments.filled], True

    def screen(self, block: Block, counts: KeyCounts) -> pa.Table:
        """Return each set's size, digest and the bands that may contain a match, given ``whole_segments`` counts."""
        shingles, offsets = self.similarity.hashed_sets(block)
        segments = self.similarity.segments(shingles, offsets, _SCREEN_SURPLUS)
        is_unique = segments.filled.copy()
        is_unique[segments.filled] = counts.totals[counts.slots] == 1
        is_candidate = sum_sequences(is_unique, segments.offsets) <= segments.distances
        bands = np.zeros(len(block.documents), np.int64)
        np.add.at(bands, segments.sets[is_candidate], 1 << segments.bands[is_candidate])
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets)
        ]
        id_columns = {name: block.documents.field(name) for name in ("doc_id", "key")}
        return pa.table(
            id_columns
            | {"n_shingles": np.diff(offsets), "digest": digests, "bands": bands}
        )

    def shingles(self, block: Block) -> tuple[np.ndarray, bool]:
        return self.similarity.hashed_sets(block)[0], True

    def limit_sizes(self, block: Block, counts: KeyCounts) -> pa.Table:
        """Add ``limits``, the maximum size of a match for each set, to the block, given ``shingles`` counts."""
        offsets = self.similarity.hashed_sets(block)[1]
        limits = self.similarity.largest_partner(
            np.diff(offsets), sum_sequences(counts.totals[counts.slots] > 1, offsets)
        )
        return pa.table(
            replace(block, arrays=block.arrays | {"limits": limits}).as_row()
        )

    def leading(self, blocks: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the first few segments of each entry, which are enough to detect dense clusters of sets."""
        for segments, entries in self._entries(blocks):
            mask = segments.filled & (
                concat_ranges(0, np.diff(segments.offsets)) < _LEADING_SEGMENTS
            )
            columns = {
                name: values[get_parent_indices(segments.offsets)[mask]]
                for name, values in entries.items()
            }
            yield pa.record_batch(
                columns | {"signature": segments.signatures[mask].view(np.int64)}
            )

    def postings(self, blocks: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield postings for each segment and its single-shingle deletions, with the entry's slack as ``spare``."""
        for segments, entries in self._entries(blocks):
            segment_to_entry = get_parent_indices(segments.offsets)
            distances = self.similarity.distance(
                entries["size"] + np.minimum(entries["limit"], 1 << segments.bands)
            )
            slack = 2 * np.diff(segments.offsets) - distances - 1
            for segment_idx, deleted in (
                (np.arange(len(segment_to_entry)), None),
                (segments.segment_of_shingle, segments.shingles),
            ):
                signatures = (
                    segments.signatures[segment_idx]
                    if deleted is None
                    else segments.signatures[segment_idx] - deleted
                )
                entry_idx = segment_to_entry[segment_idx]
                yield pa.record_batch(
                    {
                        **{name: values[entry_idx] for name, values in entries.items()},
                        "signature": signatures.view(np.int64),
                        "whole": np.full(len(segment_idx), deleted is None),
                        "band": segments.bands[entry_idx],
                        "segment": segment_idx - segments.offsets[entry_idx],
                        "spare": slack[entry_idx],
                    }
                )

    def sketches(self, blocks: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield an XOR bitmap of each entry's shingles. Hamming distance is a lower bound on differing shingles."""
        for segments, entries in self._entries(blocks):
            lengths = np.maximum((_SKETCH_BITS_PER_SHINGLE << segments.bands) // 64, 1)
            offsets = lengths_to_offsets(lengths)
            entry_idx = get_parent_indices(segments.offsets)[
                segments.segment_of_shingle
            ]
            bits = segments.shingles.view(np.int64) % (64 * lengths[entry_idx])
            bitmaps = np.zeros(offsets[-1], np.int64)
            np.bitwise_xor.at(bitmaps, offsets[entry_idx] + bits // 64, 1 << bits % 64)
            yield pa.record_batch(
                entries
                | {"band": segments.bands, "sketch": to_list_array(bitmaps, offsets)}
            )

    def verify(self, pairs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the candidate pairs that meet the similarity threshold, comparing actual words rather than hashes."""
        get_shingles = lru_cache(maxsize=4)(self.similarity.shingles)
        overlaps, union_sizes = [], []
        for left_text, right_text in zip(
            pairs["text"], pairs["other_text"], strict=True
        ):
            left = get_shingles(left_text.as_py())
            right = get_shingles(right_text.as_py())
            overlaps.append(len(left & right))
            union_sizes.append(len(left) + len(right) - overlaps[-1])
        columns = {
            "doc_id": pairs["doc_id"],
            "other_id": pairs["other_id"],
            "shared": overlaps,
            "total": union_sizes,
        }
        yield pa.record_batch(columns).filter(
            list(map(self.similarity.is_met, overlaps, union_sizes))
        )

    def _entries(
        self, blocks: pa.RecordBatch
    ) -> Iterator[tuple[Segments, dict[str, np.ndarray]]]:
        """Yield each block's segments for the remaining candidate bands, with per-entry document metadata."""
        for block in map(Block.of, blocks.to_struct_array()):
            shingles, offsets = self.similarity.hashed_sets(block)
            sizes = np.diff(offsets)
            limits = block.arrays["limits"]
            eligible_bands = ((2 << get_size_band(np.maximum(sizes, limits))) - 1) * (
                limits > 0
            )
            bands = block.documents.field("bands").to_numpy() & eligible_bands
            segments = self.similarity.segments(shingles, offsets, 1, bands)
            metadata = {
                "doc_id": block.documents.field("doc_id").to_numpy(),
                "size": sizes,
                "limit": limits,
            }
            yield segments, {
                name: values[segments.sets] for name, values in metadata.items()
            }
