"""Lattices of all possible word segmentations under a SentencePiece vocabulary."""

from itertools import count

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from feira.llm.arrays import (
    to_ragged_bytes,
    group_indices_by_value,
    get_parent_indices,
    concat_ranges,
    find_run_starts,
)

# SentencePiece's whitespace marker.
SPACE_MARK = "▁"


class PieceTrie:
    """A UTF-8 byte trie of a model's non-special pieces, with vectorised lookup from many positions at once."""

    def __init__(self, model: SentencePieceProcessor):
        self.size = model.get_piece_size()
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        self.ordinary = [
            piece
            for piece in range(self.size)
            if not any(check(piece) for check in special_checks)
        ]
        self._unknown = model.unk_id()
        self._byte_pieces = np.array(
            model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        )

        children: dict[int, int] = {}
        terminal_nodes = []
        for piece_text in model.id_to_piece(self.ordinary):
            node = 0
            for byte in piece_text.encode():
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            terminal_nodes.append(node)
        self._steps, self._children = (
            np.array(column) for column in zip(*sorted(children.items()), strict=True)
        )
        self._piece_at = np.full(len(children) + 1, -1)
        self._piece_at[terminal_nodes] = self.ordinary

    def matches(self, data: np.ndarray, limits: np.ndarray) -> list[np.ndarray]:
        """Return the start, end and piece id of every match that starts at a character and ends within its limit.

        A character with no piece of its own uses byte fallback, or the unknown piece if the model has no byte pieces.
        """
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        widths = np.zeros(len(data), np.int64)
        widths[char_starts] = np.diff(char_starts, append=len(data))
        needs_fallback = widths > 0
        matches = []
        starts = char_starts
        nodes = np.zeros(len(char_starts), np.int64)
        for length in count(1):
            transitions = nodes << 8 | data[starts + length - 1]
            indices = np.minimum(
                np.searchsorted(self._steps, transitions), len(self._steps) - 1
            )
            has_child = self._steps[indices] == transitions
            starts = starts[has_child]
            nodes = self._children[indices[has_child]]
            pieces = self._piece_at[nodes]
            match_starts = starts[pieces >= 0]
            matches.append((match_starts, match_starts + length, pieces[pieces >= 0]))
            needs_fallback[match_starts[widths[match_starts] == length]] = False
            can_extend = starts + length < limits[starts]
            starts = starts[can_extend]
            nodes = nodes[can_extend]
            if not len(starts):
                break
        fallback_starts = np.flatnonzero(needs_fallback)
        if (self._byte_pieces == self._unknown).any():
            matches.append(
                (
                    fallback_starts,
                    fallback_starts + widths[fallback_starts],
                    np.full(len(fallback_starts), self._unknown),
                )
            )
        else:
            byte_positions = concat_ranges(fallback_starts, widths[fallback_starts])
            matches.append(
                (
                    byte_positions,
                    byte_positions + 1,
                    self._byte_pieces[data[byte_positions]],
                )
            )
        return [np.concatenate(column) for column in zip(*matches, strict=True)]


class Lattice:
    """Segmentation lattices for a batch of words.

    Word ``i`` has a node for each byte boundary, from ``firsts[i]`` to ``lasts[i]``. Edge ``j`` is labelled
    ``pieces[j]`` and connects node ``starts[j]`` to ``ends[j]``. Edges are sorted by end node, longest first.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array):
        data, offsets = to_ragged_bytes(words)
        word_indices = get_parent_indices(offsets)
        starts, ends, pieces = trie.matches(data, offsets[word_indices + 1])
        order = np.argsort(ends << 32 | starts, kind="stable")
        self.pieces = pieces[order]
        self.words = word_indices[starts[order]]
        self.starts, self.ends = starts[order] + self.words, ends[order] + self.words
        self.firsts = offsets[:-1] + np.arange(len(words))
        self.lasts = offsets[1:] + np.arange(len(words))
        self.node_count = len(data) + len(words)

    def forward(self, scores: np.ndarray, combine: np.ufunc) -> np.ndarray:
        """Return each node's forward score: the best path with ``maximum``, or the sum over paths with ``logaddexp``.

        ``scores`` has one row per piece and, optionally, one column per model.
        """
        steps = group_indices_by_value(self.ends - self.firsts[self.words])
        return self._sweep(steps, self.starts, self.ends, scores, combine)

    def edge_probabilities(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each edge's posterior probability of being in its word's segmentation, using forward-backward."""
        log_alpha = self.forward(log_probabilities, np.logaddexp)
        by_start = np.argsort(self.starts, kind="stable")
        steps = [
            by_start[step]
            for step in group_indices_by_value(
                (self.lasts[self.words] - self.starts)[by_start]
            )
        ]
        log_beta = self._sweep(
            steps, self.ends, self.starts, log_probabilities, np.logaddexp
        )
        edge_scores = (
            log_alpha[self.starts]
            + log_probabilities[self.pieces]
            + log_beta[self.ends]
        )
        return np.exp(edge_scores - log_alpha[self.lasts[self.words]])

    def _sweep(
        self,
        steps: list[np.ndarray],
        sources: np.ndarray,
        targets: np.ndarray,
        scores: np.ndarray,
        combine: np.ufunc,
    ) -> np.ndarray:
        node_scores = np.zeros((self.node_count, *scores.shape[1:]))
        for edges in steps:
            group_starts = find_run_starts(targets[edges])
            incoming_scores = node_scores[sources[edges]] + scores[self.pieces[edges]]
            node_scores[targets[edges[group_starts]]] = combine.reduceat(
                incoming_scores, group_starts
            )
        return node_scores
