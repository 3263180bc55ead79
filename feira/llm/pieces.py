"""N-best SentencePiece encoding and decoding.

A forward Viterbi pass computes the best score for reaching each node of the piece lattice. These scores are an
exact heuristic for a backward A* search from the end of the lattice, which therefore yields complete paths in
score order.

Pieces never cross a word boundary, so a text's lattice is a chain of word lattices. The best path needs no
branching and is backtracked for all words at once. The next n - 1 paths can differ from it only in the n - 1 words
with the smallest margin to their second-best path, so A* runs only on those words, regardless of text length.
"""

import heapq
from collections.abc import Iterator
from functools import cached_property
from itertools import count, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from feira.functions.columns import alias_columns
from feira.llm import arrays
from feira.llm.lattice import SPACE_MARK, Lattice, PieceTrie
from feira.llm.tasks import (
    WordCache,
    apply_to_text,
    add_package_to_worker_path,
    slice_by_size,
)

# Quantize scores to multiples of this step so that sums are exact and tie-breaking is deterministic.
_SCORE_STEP = 2.0**-20

# A word segmentation: (score loss relative to the best path, piece ids).
type Path = tuple[float, list[int]]


def encode_pieces(docs: DataFrame, model_path: str, n_best: int = 1) -> DataFrame:
    """Encode each full text into its n-best segmentations under a SentencePiece model.

    Returns ``doc_id``, the best ``ids`` with ``n_pieces`` and ``score``, up to ``n_best - 1`` ``alternatives``
    (``score``, ``ids``; best first), and ``round_trip``: whether the ids decode to the original text. This holds
    unless the model's normalisation is lossy; for example, U+2581 decodes to a space. Ties prefer the longer last
    piece. A null or empty text has no pieces, score 0 and no alternatives. Each input row produces one output row,
    even if its id is null or duplicated. Other columns are ignored, and empty input returns an empty result.
    """
    return_type = "struct<best: array<struct<score: double, ids: array<int>>>, round_trip: boolean>"
    encoded = apply_to_text(
        docs.sparkSession, Segmenter(model_path, n_best), return_type
    )
    encoded_df = docs.select("doc_id", encoded.alias("encoded")).select(
        "doc_id", "encoded.*"
    )
    best = F.col("best")[0]
    return encoded_df.select(
        "doc_id",
        *alias_columns(
            ids=best["ids"],
            n_pieces=F.size(best["ids"]).cast("long"),
            score=best["score"],
        ),
        *alias_columns(
            alternatives=F.slice("best", 2, n_best), round_trip="round_trip"
        ),
    )


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and ``text``.

    A null list decodes to empty text, a null or out-of-vocabulary id to the unknown piece, and invalid UTF-8 to U+FFFD.
    """
    add_package_to_worker_path(df.sparkSession)
    decoder = df.sparkSession.sparkContext.broadcast(
        Decoder(SentencePieceProcessor(model_file=model_path))
    )

    @F.arrow_udf("binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            decoder.value(ids[chunk])
            for ids in batches
            for chunk in slice_by_size(ids.value_lengths())
        )

    return df.select(
        "doc_id", F.make_valid_utf8(decode_ids("ids").cast("string")).alias("text")
    )


def piece_scores(model: SentencePieceProcessor, ordinary_ids: list[int]) -> np.ndarray:
    """Return the log-probability of each piece. Fallback pieces score far below all others.

    BPE models store integer merge ranks instead, which are converted to probabilities using Zipf's law. The best
    path is then the most likely segmentation over the vocabulary, which may differ from the greedy merge result.
    """
    model_scores = np.array(model.get_score(ordinary_ids))
    if (model_scores == np.rint(model_scores)).all():
        frequencies = 1 / np.arange(1, len(ordinary_ids) + 1)
        model_scores = np.log(frequencies / frequencies.sum())
    scores = np.full(model.get_piece_size(), model_scores.min() - 10)
    scores[ordinary_ids] = model_scores
    return np.rint(scores / _SCORE_STEP) * _SCORE_STEP


class LatticeSearch:
    """Path search over word lattices, guided by the forward Viterbi scores."""

    def __init__(self, lattice: Lattice, scores: np.ndarray):
        self._lattice = lattice
        self._reach = lattice.forward(scores, np.maximum)
        # Score lost by taking each edge, relative to the best path to its end node.
        self._losses = (
            self._reach[lattice.ends]
            - self._reach[lattice.starts]
            - scores[lattice.pieces]
        )
        self._incoming = np.searchsorted(
            lattice.ends, np.arange(lattice.node_count + 1)
        )

    def best_paths(self) -> pa.StructArray:
        """Return each word's best ``ids``, ``score`` and ``margin`` to the second-best path (infinite if none)."""
        lattice = self._lattice
        optimal_edges = np.flatnonzero(self._losses == 0)
        on_best_path = np.zeros(len(lattice.pieces), bool)
        nodes, start_nodes = lattice.lasts, lattice.firsts
        while (is_active := nodes > start_nodes).any():
            edges = optimal_edges[
                np.searchsorted(optimal_edges, self._incoming[nodes[is_active]])
            ]
            on_best_path[edges] = True
            nodes = lattice.starts[edges]
            start_nodes = start_nodes[is_active]
        is_alternative = (
            np.isin(lattice.ends, lattice.ends[on_best_path], kind="table")
            & ~on_best_path
        )
        margins = np.full(len(lattice.lasts), np.inf)
        np.minimum.at(
            margins, lattice.words[is_alternative], self._losses[is_alternative]
        )
        offsets = arrays.lengths_to_offsets(
            np.bincount(lattice.words[on_best_path], minlength=len(margins))
        )
        ids = arrays.to_list_array(
            lattice.pieces[on_best_path].astype(np.int32), offsets
        )
        return arrays.to_struct_array(
            ids=ids, score=self._reach[lattice.lasts], margin=margins
        )

    def paths(self, word_idx: int) -> Iterator[Path]:
        """Yield all segmentations of a word, best first, using backward A* search.

        Partial paths are linked lists with shared tails, so the cost of a step is independent of word length.
        """
        lattice, counter = self._lattice, count()
        heap = [(0.0, lattice.lasts.item(word_idx), next(counter), None)]
        while heap:
            loss, node, _, tail = heapq.heappop(heap)
            if node == lattice.firsts[word_idx]:
                yield loss, list(_iter_linked_list(tail))
            for edge in range(self._incoming[node], self._incoming[node + 1]):
                path = lattice.pieces.item(edge), tail
                heapq.heappush(
                    heap,
                    (
                        loss + self._losses.item(edge),
                        lattice.starts.item(edge),
                        next(counter),
                        path,
                    ),
                )


def _iter_linked_list(tail: tuple | None) -> Iterator[int]:
    while tail:
        piece, tail = tail
        yield piece


class Segmenter:
    """Computes the n-best segmentations for a batch of texts."""

    def __init__(self, model_path: str, n_best: int):
        if n_best < 1:
            raise ValueError("At least one segmentation must be asked for.")
        self._n_best = n_best
        self._model = SentencePieceProcessor(model_file=model_path)
        self._trie = PieceTrie(self._model)
        self._scores = piece_scores(self._model, self._trie.ordinary)
        self._decode = Decoder(self._model)
        if any(
            SPACE_MARK in piece.lstrip(SPACE_MARK)
            for piece in self._model.id_to_piece(self._trie.ordinary)
        ):
            raise ValueError(
                f"Pieces of {model_path} reach across the start of a word."
            )

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        words, offsets = self._split(texts)
        best = self._best_paths(words)
        ids, id_offsets = arrays.to_ragged_values(best.field("ids"))
        total_scores = arrays.sum_sequences(best.field("score").to_numpy(), offsets)

        margins = best.field("margin").to_numpy()
        candidates = [
            start + _argsort_smallest(margins[start:end], self._n_best - 1)
            for start, end in pairwise(offsets)
        ]
        candidate_paths = iter(
            self._top_paths(words.take(np.concatenate(candidates))).to_pylist()
        )

        scores, sequences, counts = [], [], []
        for text_idx, positions in enumerate(candidates):
            variants = _best_combinations(
                list(islice(candidate_paths, len(positions))), self._n_best
            )
            gaps = zip(
                id_offsets[[offsets[text_idx], *positions + 1]],
                id_offsets[[*positions, offsets[text_idx + 1]]],
            )
            unchanged = [ids[start:end] for start, end in gaps]
            for loss, choices in variants:
                parts = [part for pair in zip(unchanged, choices) for part in pair]
                sequences.append(
                    np.concatenate([*parts, unchanged[-1]], dtype=np.int32)
                )
                scores.append(total_scores[text_idx] - loss)
            counts.append(len(variants))

        all_ids = arrays.to_list_array(
            np.concatenate(sequences),
            arrays.lengths_to_offsets(list(map(len, sequences))),
        )
        variant_offsets = arrays.lengths_to_offsets(counts)
        decoded = self._decode(all_ids.take(variant_offsets[:-1]))
        return arrays.to_struct_array(
            best=arrays.to_list_array(
                arrays.to_struct_array(score=np.array(scores), ids=all_ids),
                variant_offsets,
            ),
            round_trip=pc.equal(decoded, texts.cast(pa.binary())),
        )

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Apply the model's normalisation and split before each run of space marks."""
        data, offsets = arrays.to_ragged_bytes(
            pa.array(map(self._model.normalize, texts.to_pylist()), pa.large_string())
        )
        mark = SPACE_MARK.encode()
        is_word_start = np.zeros(len(data), bool)
        is_word_start[:-2] = (
            (data[:-2] == mark[0]) & (data[1:-1] == mark[1]) & (data[2:] == mark[2])
        )
        is_word_start[3:] &= ~is_word_start[:-3]
        return arrays.split_before(data, offsets, is_word_start)

    def _search(self, words: pa.Array) -> LatticeSearch:
        return LatticeSearch(Lattice(self._trie, words), self._scores)

    @cached_property
    def _best_paths(self) -> WordCache:
        return WordCache(lambda words: self._search(words).best_paths())

    @cached_property
    def _top_paths(self) -> WordCache:
        def find_top_paths(words: pa.Array) -> pa.Array:
            search = self._search(words)
            paths = [
                list(islice(search.paths(word_idx), self._n_best))
                for word_idx in range(len(words))
            ]
            return pa.array(
                paths,
                pa.list_(
                    pa.struct({"loss": pa.float64(), "ids": pa.list_(pa.int32())})
                ),
            )

        return WordCache(find_top_paths)


def _argsort_smallest(values: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of the ``n`` smallest values, in index order. Ties prefer the lower index."""
    if len(values) <= n:
        return np.arange(len(values))
    candidates = np.flatnonzero(values <= np.partition(values, n)[n])
    return np.sort(candidates[np.argsort(values[candidates], kind="stable")[:n]])


def _best_combinations(
    paths_per_word: list[list[dict]], n: int
) -> list[tuple[float, list[list[int]]]]:
    """Return the ``n`` combinations of one path per word with the lowest total loss."""
    beam = [(0.0, [])]
    for paths in paths_per_word:
        candidates = [
            (loss + path["loss"], [*prefix, path["ids"]])
            for loss, prefix in beam
            for path in paths
        ]
        beam = sorted(candidates, key=lambda combination: combination[0])[:n]
    return beam


class Decoder:
    """Decodes lists of piece ids to bytes."""

    def __init__(self, model: SentencePieceProcessor):
        pieces = model.id_to_piece(list(range(model.get_piece_size())))

        def decode_piece(piece_id: int, piece: str) -> bytes:
            if model.is_byte(piece_id):
                return bytes([int(piece.strip("<>"), 16)])
            if model.is_control(piece_id) or model.is_unknown(piece_id):
                return model.decode([piece_id]).encode()
            return piece.replace(SPACE_MARK, " ").encode()

        surfaces = [
            decode_piece(piece_id, piece) for piece_id, piece in enumerate(pieces)
        ]
        # The model's dummy prefix space is not part of the text, so the first piece needs a separate surface form.
        adds_dummy_prefix = model.normalize("a").startswith(SPACE_MARK)
        initial_surfaces = [
            (
                surface[1:]
                if adds_dummy_prefix and piece.startswith(SPACE_MARK)
                else surface
            )
            for surface, piece in zip(surfaces, pieces, strict=True)
        ]
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.large_binary())
        self._silent = np.array([not surface for surface in surfaces])
        self._unknown = model.unk_id()

    def __call__(self, sequences: pa.Array) -> pa.Array:
        ids, offsets = arrays.to_ragged_values(sequences)
        ids = np.where(
            (ids >= 0) & (ids < len(self._silent)), ids, self._unknown
        ).astype(np.int32)
        non_empty_positions = np.append(np.flatnonzero(~self._silent[ids]), len(ids))
        first_positions = non_empty_positions[
            np.searchsorted(non_empty_positions, offsets[:-1])
        ]
        ids[first_positions[first_positions < offsets[1:]]] += len(self._silent)
        data, byte_offsets = arrays.to_ragged_bytes(self._surfaces.take(ids))
        return arrays.to_binary_array(data, byte_offsets[offsets]).cast(pa.binary())
