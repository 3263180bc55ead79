"""Document quality scoring with a conditional random field (CRF) that labels each line good or bad.

A line's label depends on its own features and on the features and labels of adjacent lines. A document's score is
the length-weighted mean of its lines' forward-backward marginals.

Training labels are document-level, so a single document never contains a label change. Training sequences are
therefore built by concatenating short runs of lines from different documents, each with its document's label.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.llm.arrays import (
    to_list_array,
    mix64,
    get_parent_indices,
    concat_ranges,
    to_struct_array,
    sum_sequences,
)
from feira.llm.crf import LinearChainCRF, fit_crf
from feira.llm.line_features import extract_line_features
from feira.llm.tasks import apply_to_text

RUN_LINES = 6
CHAIN_LINES = 24


@dataclass(frozen=True)
class QualityScorer:
    """Scores text quality. If there is no model because the training set was empty, every line scores 0.5."""

    lines: LinearChainCRF | None

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        features, lengths, offsets = extract_line_features(texts)
        line_scores = (
            self.lines.marginals(features, offsets)
            if self.lines
            else np.full(len(lengths), 0.5)
        )
        scores = np.minimum(
            sum_sequences(line_scores * lengths, offsets)
            / sum_sequences(lengths, offsets),
            1,
        )
        return to_struct_array(
            score=scores,
            line_scores=to_list_array(line_scores.astype(np.float32), offsets),
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8000,
    max_runs: int = 12_000,
) -> QualityScorer:
    """Fit a scorer on up to ``max_documents`` rows of ``labels`` (``doc_id``, ``quality`` 0 or 1), sampled by hash.

    Features are extracted from the full texts. Training uses at most ``max_runs`` runs of ``RUN_LINES`` lines, taken
    round-robin from the sampled documents. Labels that are null, not 0 or 1, or have no matching document are
    ignored. If a document has conflicting labels, the lowest is used.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("label")
    )
    sampled_labels = deduplicated_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    runs = apply_to_text(
        docs.sparkSession, _extract_line_runs, "array<array<array<float>>>"
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", F.posexplode(runs).alias("turn", "run"))
        .withColumn("draw", F.xxhash64("turn", "doc_id"))
        .orderBy("turn", "draw")
        .limit(max_runs)
        .toArrow()
        .sort_by("draw")
    )
    if not len(examples):
        return QualityScorer(None)
    runs = examples["run"].combine_chunks()
    line_labels = np.repeat(
        examples["label"].to_numpy(), runs.value_lengths().to_numpy()
    )
    features = (
        runs.flatten()
        .flatten()
        .to_numpy()
        .reshape(len(line_labels), -1)
        .astype(np.float64)
    )
    chain_offsets = np.append(
        np.arange(0, len(line_labels), CHAIN_LINES), len(line_labels)
    )
    return QualityScorer(fit_crf(features, line_labels, chain_offsets))


def score_quality(docs: DataFrame, scorer: QualityScorer) -> DataFrame:
    """Return ``doc_id``, the document ``score`` from 0 (bad) to 1 (good), and the underlying ``line_scores``.

    A null or empty text is scored as one empty line. Each input row produces one output row, even if its id is null
    or duplicated, and identical texts get identical scores. Other columns are ignored, and empty input returns an
    empty result.
    """
    scored = apply_to_text(
        docs.sparkSession, scorer, "struct<score: double, line_scores: array<float>>"
    )
    return docs.select("doc_id", scored.alias("scored")).select("doc_id", "scored.*")


def _extract_line_runs(texts: pa.Array) -> pa.Array:
    """Split each text's line features into runs, shuffled so that sampling is not biased to the start of the text."""
    features, _, offsets = extract_line_features(texts)
    line_indices = concat_ranges(0, np.diff(offsets))
    run_starts = np.flatnonzero(line_indices % RUN_LINES == 0)
    lines = to_list_array(
        features.astype(np.float32).ravel(),
        np.arange(len(features) + 1) * features.shape[1],
    )
    run_offsets = np.searchsorted(run_starts, offsets)
    order = np.lexsort(
        (
            mix64(features[run_starts].sum(axis=1).view(np.uint64)),
            get_parent_indices(run_offsets),
        )
    )
    return to_list_array(
        to_list_array(lines, np.append(run_starts, len(features))).take(order),
        run_offsets,
    )
