"""Language identification with unigram models marginalised over segmentations.

Each language is a distribution over the pieces of one fixed SentencePiece vocabulary. A word's probability is the sum
over all its segmentations, computed with the forward algorithm, and a text's probability is the product over its words.
The distributions are fitted by expectation maximisation: tasks compute expected piece counts, and Spark sums them.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from feira.functions.columns import alias_columns
from feira.llm.arrays import (
    to_ragged_bytes,
    group_indices_by_value,
    split_words,
    to_struct_array,
    sum_sequences,
)
from feira.llm.corpus import in_sample
from feira.llm.lattice import SPACE_MARK, Lattice, PieceTrie
from feira.llm.tasks import WordCache, apply_to_text, map_batches
from feira.llm.workspace import Workspace
from feira.storage.frames import create_local_df

UNDETERMINED = "und"

# Bounds the size of the broadcast model, which has one column per language.
MAX_LANGUAGES = 512

# Smoothing weights for interpolating each language with the mean of all languages and with a uniform distribution.
_POOLED_WEIGHT = 0.02
_UNIFORM_WEIGHT = 0.001


@dataclass
class LanguageIdentifier:
    """Unigram language classifier. ``log_probabilities`` has one row per piece and one column per language."""

    trie: PieceTrie
    languages: list[str]
    log_probabilities: np.ndarray

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        words, offsets = split_words(*to_ragged_bytes(texts))
        word_log_likelihoods = (
            self._known_words(words)
            .flatten()
            .to_numpy()
            .reshape(-1, len(self.languages))
        )
        log_likelihoods = sum_sequences(
            word_log_likelihoods.astype(np.float64), offsets
        )
        odds = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
        return to_struct_array(
            lang_pred=pa.array(self.languages).take(log_likelihoods.argmax(axis=1)),
            score=1 / odds.sum(axis=1),
        )

    def lattice(self, words: pa.Array) -> Lattice:
        """Build the lattice of the lower-cased words. Non-letters carry no language signal and are treated as spaces."""
        prefixed = pc.binary_replace_slice(
            pc.utf8_lower(words.cast(pa.large_string())), 0, 0, SPACE_MARK
        )
        normalised = pc.replace_substring_regex(prefixed, r"[^\p{L}\p{M}]+", SPACE_MARK)
        return Lattice(self.trie, pc.utf8_rtrim(normalised, SPACE_MARK))

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        lattice = self.lattice(words)
        return lattice.forward(self.log_probabilities, np.logaddexp)[lattice.lasts]

    @cached_property
    def _known_words(self) -> WordCache:
        def score_words(words: pa.Array) -> pa.Array:
            values = self.log_likelihoods(words).astype(np.float32).ravel()
            return pa.FixedSizeListArray.from_arrays(values, len(self.languages))

        return WordCache(score_words)


def fit_language_identifier(
    labelled: DataFrame,
    vocabulary_path: str,
    sample_per_language: int = 2000,
    iterations: int = 4,
) -> LanguageIdentifier:
    """Fit a model on ``text`` and ``lang``, sampling about ``sample_per_language`` whole documents per language.

    Sampling uses a hash of ``doc_id``. Rows with no language label or no letters are ignored.
    """
    labelled = labelled.select("doc_id", "text", "lang").filter(
        F.col("lang").isNotNull() & _has_letters()
    )
    doc_counts = sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
    trie = PieceTrie(SentencePieceProcessor(model_file=vocabulary_path))
    uniform_log_probs = np.full((trie.size, len(doc_counts)), -np.log(trie.size))
    model = LanguageIdentifier(
        trie, [language for language, _ in doc_counts], uniform_log_probs
    )
    if not doc_counts:
        return model

    spark = labelled.sparkSession
    fractions = [
        (language, index, sample_per_language / count)
        for index, (language, count) in enumerate(doc_counts)
    ]
    with_fractions = labelled.join(
        F.broadcast(
            create_local_df(spark, fractions, "lang string, language int, share double")
        ),
        "lang",
    )
    word = F.explode(F.regexp_extract_all(F.make_valid_utf8("text"), F.lit(r"\S+"), 0))
    words = with_fractions.filter(in_sample(F.col("share"))).select(
        "language", word.alias("word")
    )
    with Workspace(spark) as workspace:
        word_counts = workspace.store(words.groupBy("language", "word").count()).rows
        for _ in range(iterations):
            model = replace(
                model,
                log_probabilities=_smoothed_log_probabilities(
                    _compute_expected_counts(word_counts, model)
                ),
            )
    return model


def identify_languages(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Return ``doc_id``, the most likely language of the whole text as ``lang_pred``, and its posterior as ``score``.

    A text that is null or has no letters gets ``und`` and score 0, as does every text if the model has no languages.
    Ties go to the first language in code point order. There is one output row per input row, even for null or
    duplicate ids. Other columns are ignored, and empty input returns an empty result.
    """
    return docs.select("doc_id", _predict_language(docs, model).alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageIdentifier, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose language is identified with a score of at least ``min_score``, preserving all columns."""
    scored = docs.select(
        *alias_columns(whole=F.struct("*"), found=_predict_language(docs, model))
    )
    return scored.filter(
        (F.col("found.score") > 0) & (F.col("found.score") >= min_score)
    ).select("whole.*")


def _has_letters() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _predict_language(docs: DataFrame, model: LanguageIdentifier) -> Column:
    undetermined = F.struct(
        *alias_columns(lang_pred=F.lit(UNDETERMINED), score=F.lit(0.0))
    )
    if not model.languages:
        return undetermined
    prediction = apply_to_text(
        docs.sparkSession, model, "struct<lang_pred: string, score: double>"
    )
    return F.when(_has_letters(), prediction).otherwise(undetermined)


def _compute_expected_counts(
    word_counts: DataFrame, model: LanguageIdentifier
) -> np.ndarray:
    """Compute expected piece counts per language (the E-step). At most this matrix is collected to the driver."""
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(model)

    def count_pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for rows in map(
            batch.take, group_indices_by_value(batch["language"].to_numpy())
        ):
            language = rows["language"][0].as_py()
            lattice = broadcast_model.value.lattice(rows["word"])
            posteriors = lattice.edge_probabilities(
                broadcast_model.value.log_probabilities[:, language]
            )
            piece_counts = np.bincount(
                lattice.pieces, posteriors * rows["count"].to_numpy()[lattice.words]
            ).astype(np.float64)
            piece_ids = np.flatnonzero(piece_counts)
            yield pa.record_batch(
                {
                    "piece": piece_ids,
                    "language": np.full(len(piece_ids), language),
                    "uses": piece_counts[piece_ids],
                }
            )

    partial_counts = map_batches(
        word_counts, count_pieces, "piece long, language long, uses double"
    )
    totals = (
        partial_counts.groupBy("piece", "language")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    counts = np.zeros_like(model.log_probabilities)
    counts[totals["piece"].to_numpy(), totals["language"].to_numpy()] = totals[
        "uses"
    ].to_numpy()
    return counts


def _smoothed_log_probabilities(counts: np.ndarray) -> np.ndarray:
    mle_probs = counts / np.maximum(counts.sum(axis=0), 1e-9)
    smoothing_mass = _POOLED_WEIGHT * mle_probs.mean(
        axis=1, keepdims=True
    ) + _UNIFORM_WEIGHT / len(counts)
    return np.log((1 - _POOLED_WEIGHT - _UNIFORM_WEIGHT) * mle_probs + smoothing_mass)
