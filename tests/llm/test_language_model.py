import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feira.llm import tally
from feira.llm.language_model import score_texts
from tests.llm.support import make_edge_case_rows, generate_text, table

START, END = "start", "end"


class ReferenceModel:
    """Recursive implementation of the smoothing formula. Words are bytes, so they never collide with START or END."""

    def __init__(self, texts: list[str | None], order: int, smoothing: float):
        self.order, self.smoothing = order, smoothing
        padded = [(START, *self.tokens(text)) for text in texts]
        spans = (
            (sequence, i, n)
            for sequence in padded
            for n in range(1, order + 1)
            for i in range(len(sequence))
        )
        self.counts = Counter(
            sequence[i : i + n] for sequence, i, n in spans if i + n <= len(sequence)
        )
        self.vocabulary = {token for sequence in padded for token in sequence[1:]}
        self.total = sum(len(sequence) - 1 for sequence in padded)

    @staticmethod
    def tokens(text: str | None) -> list:
        return [*(text or "").encode().lower().split(), END]

    def chance(self, context: tuple, token) -> float:
        if not context:
            return (self.counts[token,] + 1) / (self.total + len(self.vocabulary) + 1)
        backoff_prob = self.chance(context[1:], token)
        context_count = self.counts[context]
        pseudocount = self.smoothing * math.sqrt(context_count)
        return (
            (self.counts[*context, token] + pseudocount * backoff_prob)
            / (context_count + pseudocount)
            if context_count
            else backoff_prob
        )

    def row(self, text: str | None) -> tuple:
        sequence = (START, *self.tokens(text))
        probs = (
            self.chance(sequence[max(i - self.order + 1, 0) : i], sequence[i])
            for i in range(1, len(sequence))
        )
        unigram_log_prob = sum(
            math.log10(self.chance((), token)) for token in sequence[1:]
        )
        n_known = sum(token in self.vocabulary for token in sequence[1:])
        return (
            len(sequence) - 1,
            n_known,
            unigram_log_prob,
            sum(map(math.log10, probs)),
            self.total,
        )


@pytest.mark.parametrize("order", [1, 3, 4])
def test_automaton_scores_match_reference_model(spark, monkeypatch, order):
    monkeypatch.setattr(tally, "KEYS_PER_WAVE", 120_000)
    rows = [
        *((i, generate_text(i, i * 7 % 200, "a b Co")) for i in range(60)),
        *make_edge_case_rows(),
    ]
    model = ReferenceModel(
        [text for doc_id, text in rows if doc_id is not None and doc_id % 3], order, 2.0
    )
    scored = score_texts(
        table(spark, rows), F.col("doc_id") % 3 != 0, order, 2.0
    ).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored:
        assert row[2:] == pytest.approx(model.row(dict(rows)[row.doc_id]))


def test_reference_probabilities_sum_to_one():
    model = ReferenceModel(["a b a c", "b a", ""], 3, 2.0)
    for context in [(), (START,), (b"a",), (b"b", b"a"), (b"new", b"a")]:
        assert sum(
            model.chance(context, token) for token in [*model.vocabulary, b"unknown"]
        ) == pytest.approx(1)


def test_handles_empty_training_set_and_empty_input(spark):
    assert score_texts(table(spark, [(1, "a b")]), F.lit(False)).collect() == [
        (1, False, 3, 0, 0, 0, 0)
    ]
    assert score_texts(table(spark, []), F.lit(True)).collect() == []
