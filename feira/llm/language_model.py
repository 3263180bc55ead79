"""Text scoring with a smoothed word n-gram model, represented as a weighted backoff automaton.

Every training n-gram is an arc, and every history is a state with a failure arc to the next shorter history. The full
automaton grows with the corpus, so it is never broadcast. Instead, each block of documents receives the corpus-wide
counts of its own n-grams, builds the reachable part of the automaton, and traverses it left to right.

With ``h'`` the history ``h`` without its oldest token,

    P(w | h) = (c(h w) + s(h) P(w | h')) / (c(h) + s(h)),    P(w) = (c(w) + 1) / (N + V + 1).

This is Witten-Bell smoothing, with the number of distinct continuations estimated by Heaps' law as
``s(h) = smoothing * sqrt(c(h))``. All out-of-vocabulary words share one class, and each distribution sums to 1.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.functions.columns import alias_columns
from feira.llm.arrays import (
    mix64,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    sum_sequences,
)
from feira.llm.blocks import Block, store_word_blocks
from feira.llm.tally import KeyCounts, map_with_key_counts
from feira.llm.tasks import map_batches
from feira.llm.workspace import Workspace
from feira.storage.frames import materialize

# Bytes of text per block, multiplied by the n-gram order. A block's automaton uses about 20x this much memory.
_AUTOMATON_BUDGET = 6 << 20
_LANE_TOKENS = 64
_SCORES_SCHEMA = "doc_id long, trained_on boolean, n_tokens long, n_known long, base_score double, score double"


def score_texts(
    docs: DataFrame, train_on: Column, order: int = 3, smoothing: float = 100.0
) -> DataFrame:
    """Train an n-gram model on the rows where ``train_on`` is true, and score every row.

    Texts are split on ASCII whitespace, with A-Z lower-cased and an end token appended. The result has
    ``doc_id``, ``trained_on``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (unigram log10
    probability), ``score`` (log10 probability under the full model) and ``train_tokens`` (N).

    A null or empty text consists of just the end token. Rows with null or duplicate ids are still scored and used in
    training, one output row each. Other columns are ignored. With no training rows all scores are 0, and empty input
    returns an empty result. N-grams are identified by 63-bit hashes.
    """
    texts = docs.select(
        *alias_columns(
            doc_id=F.col("doc_id").cast("long"), trained_on=train_on.eqNullSafe(True)
        ),
        "text"
    )
    with Workspace(docs.sparkSession) as workspace:
        blocks = store_word_blocks(workspace, texts, _AUTOMATON_BUDGET // order)
        unigrams = (
            map_batches(blocks.rows, _count_training_unigrams, "token long, count long")
            .groupBy("token")
            .sum("count")
        )
        vocabulary_size, token_count = unigrams.agg(
            F.count("*"), F.sum("sum(count)")
        ).first()
        model = NgramModel(
            order, smoothing, base_total=(token_count or 0) + vocabulary_size + 1
        )
        scores = map_with_key_counts(
            workspace,
            blocks.rows,
            model.keys,
            order * blocks.facts["words"],
            model.score,
            _SCORES_SCHEMA,
        )
        return materialize(
            scores.withColumn("train_tokens", F.lit(token_count or 0).cast("long"))
        )[0]


class TokenSequences:
    """A block's texts as token id sequences, each wrapped in start and end tokens."""

    def __init__(self, block: Block):
        vocabulary = block.arrays["vocabulary"]
        word_counts = np.diff(block.arrays["offsets"])
        self.hashes = np.append(vocabulary, mix64(np.arange(2)))
        self.offsets = lengths_to_offsets(word_counts + 2)
        self.tokens = np.full(self.offsets[-1], len(vocabulary))
        self.tokens[self.offsets[1:] - 1] += 1
        self.tokens[concat_ranges(self.offsets[:-1] + 1, word_counts)] = block.arrays[
            "words"
        ]
        self.places = concat_ranges(0, word_counts + 2)
        self.trained_on = block.documents.field("trained_on").to_numpy(
            zero_copy_only=False
        )[get_parent_indices(self.offsets)]


def _count_training_unigrams(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for row in rows.to_struct_array():
        sequences = TokenSequences(Block.of(row))
        counts = np.bincount(
            sequences.tokens[sequences.trained_on & (sequences.places > 0)]
        )
        seen = np.flatnonzero(counts)
        yield pa.record_batch(
            {"token": sequences.hashes[seen].view(np.int64), "count": counts[seen]}
        )


@dataclass(frozen=True)
class Automaton:
    """Weighted backoff automaton, with ``arcs`` keyed by ``state << 32 | token``.

    The last state is the empty history, whose failure arc consumes any token.
    """

    arcs: pd.Index
    targets: np.ndarray
    weights: np.ndarray
    failures: np.ndarray
    failure_weights: np.ndarray

    def step(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each state in place by its token, backing off as needed, and return the accumulated weights."""
        total_weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self.arcs.get_indexer(states[pending] << 32 | tokens[pending])
            matched = pending[arcs >= 0]
            matched_arcs = arcs[arcs >= 0]
            unmatched = pending[arcs < 0]
            total_weights[matched] += self.weights[matched_arcs]
            total_weights[unmatched] += self.failure_weights[states[unmatched]]
            pending = unmatched[states[unmatched] < len(self.failures) - 1]
            states[matched], states[unmatched] = (
                self.targets[matched_arcs],
                self.failures[states[unmatched]],
            )
        return total_weights

    def traverse(self, tokens: np.ndarray, history_length: int) -> np.ndarray:
        """Return the weight of each token in a single left-to-right pass.

        A state depends only on the last ``history_length`` tokens, so the pass is vectorised by splitting it into
        lanes that advance in lockstep, each warmed up on that many preceding tokens.
        """
        weights = np.zeros(len(tokens) + _LANE_TOKENS)
        lane_starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(lane_starts), len(self.failures) - 1)
        for offset in range(-history_length, _LANE_TOKENS):
            step_weights = self.step(
                states, tokens.take(lane_starts + offset, mode="clip")
            )
            if offset >= 0:
                weights[lane_starts + offset] = step_weights
        return weights[: len(tokens)]


@dataclass(frozen=True)
class NgramModel:
    order: int
    smoothing: float
    base_total: int

    def keys(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of the n-grams ending at each token (all unigrams, then bigrams, etc.) and a training mask."""
        sequences = TokenSequences(block)
        ngram_hashes = token_hashes = sequences.hashes[sequences.tokens]
        keys, training_masks = [], []
        for history_length in range(self.order):
            keys.append(ngram_hashes[sequences.places >= history_length])
            training_masks.append(
                sequences.trained_on[sequences.places >= history_length]
            )
            ngram_hashes = mix64(np.roll(ngram_hashes, 1)) + token_hashes
        return np.concatenate(keys), np.concatenate(training_masks)

    def score(self, block: Block, key_counts: KeyCounts) -> pa.Table:
        sequences = TokenSequences(block)
        is_predicted = sequences.places > 0
        counts = key_counts.totals[key_counts.slots[: len(sequences.tokens)]]
        weights = self._automaton(sequences, key_counts).traverse(
            sequences.tokens, self.order - 1
        )
        return pa.table(
            {
                "doc_id": block.documents.field("doc_id"),
                "trained_on": block.documents.field("trained_on"),
                "n_tokens": sum_sequences(is_predicted, sequences.offsets),
                "n_known": sum_sequences(
                    is_predicted & (counts > 0), sequences.offsets
                ),
                "base_score": sum_sequences(
                    is_predicted * np.log10((counts + 1) / self.base_total),
                    sequences.offsets,
                ),
                "score": sum_sequences(is_predicted * weights, sequences.offsets),
            }
        )

    def _automaton(self, sequences: TokenSequences, key_counts: KeyCounts) -> Automaton:
        """Build an automaton with a state per distinct n-gram and an incoming arc for each one seen in training."""
        root = len(key_counts.totals)
        counts = np.append(key_counts.totals, 0)
        pseudocounts = self.smoothing * np.sqrt(np.maximum(counts, 1))
        probs = (counts + 1) / self.base_total
        sources, failures = np.full((2, root + 1), root)
        labels = np.zeros(root + 1, np.int64)
        targets = np.arange(root + 1)

        token_states, remaining_slots = np.split(
            key_counts.slots.copy(), [len(sequences.tokens)]
        )
        labels[token_states] = sequences.tokens
        ngrams = token_states
        for history_length in range(1, self.order):
            ends = np.flatnonzero(sequences.places >= history_length)
            ngrams, remaining_slots = np.split(remaining_slots, [len(ends)])
            prefixes = token_states[ends - 1]
            suffixes = token_states[ends]
            sources[ngrams], failures[ngrams], labels[ngrams] = (
                prefixes,
                suffixes,
                sequences.tokens[ends],
            )
            pseudocount = pseudocounts[prefixes]
            probs[ngrams] = (counts[ngrams] + pseudocount * probs[suffixes]) / (
                counts[prefixes] + pseudocount
            )
            token_states[ends] = ngrams
        targets[ngrams] = failures[ngrams]

        backoff_probs = np.append(
            (pseudocounts / (counts + pseudocounts))[:root], 1 / self.base_total
        )
        seen = np.flatnonzero(counts)
        arcs = pd.Index(sources[seen] << 32 | labels[seen])
        return Automaton(
            arcs,
            targets[seen],
            np.log10(probs[seen]),
            failures,
            np.log10(backoff_probs),
        )
