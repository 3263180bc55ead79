from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from feira.llm.crf import chain_marginals
from feira.llm.language_id import fit_language_identifier, identify_languages
from feira.llm.quality import fit_quality, score_quality
from feira.llm.queries import PIECE_MODEL
from feira.llm.vocabularies import resolve_tokenizer_path
from tests.llm.support import make_edge_case_rows, generate_text, table

# Synthetic languages, each defined by its syllables.
LANGUAGES = {"aa": "ka lo mi nu pe", "bb": "sch ber ung öt ze", "cc": "да ро ми ну ка"}
LABELLED_TEXT_SCHEMA = "doc_id long, text string, lang string"
QUALITY_LABEL_SCHEMA = "doc_id long, quality int"


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(2)
    offsets = np.array([0, 1, 6, 9])
    emissions = rng.normal(size=9)
    transitions = rng.normal(size=(2, 2))
    marginals, counts = np.zeros(9), np.zeros((2, 2))
    for start, end in pairwise(offsets):
        paths = list(product((0, 1), repeat=end - start))
        weights = np.exp(
            [
                emissions[start:end] @ path
                + sum(transitions[pair] for pair in pairwise(path))
                for path in paths
            ]
        )
        for path, weight in zip(paths, weights / weights.sum(), strict=True):
            marginals[start:end] += weight * np.array(path)
            for pair in pairwise(path):
                counts[pair] += weight
    actual = chain_marginals(emissions, offsets, transitions)
    assert np.allclose(actual[0], marginals) and np.allclose(actual[1], counts)


def lines(seed: int, high_quality: bool, count: int) -> list[str]:
    """Generate synthetic sentences, or low-quality versions in uppercase with exclamation marks."""
    raw_lines = [
        generate_text(seed * 100 + i, 5 + (seed + i) % 20) for i in range(count)
    ]
    return [
        line.capitalize() + "." if high_quality else line.upper().replace(" ", "!!! ")
        for line in raw_lines
    ]


def test_quality_score_is_length_weighted_mean_of_line_marginals(spark):
    mixed_lines = lines(500, True, 4) + lines(501, False, 3) + lines(502, True, 4)
    rows = [(i, "\n".join(lines(i, i % 2 == 1, 1 + i % 9))) for i in range(200)]
    rows += [(500, "\n".join(mixed_lines)), *make_edge_case_rows()]
    labels = [
        *((i, i % 2) for i in range(150)),
        (1, 1),
        (160, None),
        (161, 7),
        (None, 0),
        (999, 0),
    ]
    docs = table(spark, rows)
    scored = score_quality(
        docs, fit_quality(docs, table(spark, labels, QUALITY_LABEL_SCHEMA))
    ).collect()

    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(0 <= row.score <= 1 for row in scored)
    by_id = {row.doc_id: row for row in scored}
    assert all((by_id[i].score >= 0.5) == i % 2 for i in range(150, 200))
    assert [round(score) for score in by_id[500].line_scores] == [1] * 4 + [0] * 3 + [
        1
    ] * 4
    weights = [len(line) + 1 for line in mixed_lines]
    assert by_id[500].score == pytest.approx(
        np.average(by_id[500].line_scores, weights=weights)
    )
    assert by_id[1000][1:] == by_id[1001][1:]


def test_quality_scoring_handles_empty_inputs(spark):
    docs = table(spark, [(1, "Some text.")])
    scorer = fit_quality(docs, table(spark, [], QUALITY_LABEL_SCHEMA))
    assert score_quality(docs, scorer).collect() == [(1, 0.5, [0.5])]
    assert score_quality(table(spark, []), scorer).collect() == []


def test_language_id_handles_unseen_and_edge_case_texts(spark):
    codes = list(LANGUAGES) * 20
    training_rows = [
        (i, generate_text(i, 40, LANGUAGES[code]), code) for i, code in enumerate(codes)
    ]
    training_rows += [
        (100, None, "aa"),
        (101, "123", "dd"),
        (102, "words", None),
        (None, "kalo", "aa"),
    ]
    model = fit_language_identifier(
        table(spark, training_rows, LABELLED_TEXT_SCHEMA),
        resolve_tokenizer_path(PIECE_MODEL),
        sample_per_language=10,
    )
    assert model.languages == list(LANGUAGES)
    assert np.allclose(np.exp(model.log_probabilities).sum(axis=0), 1)

    unseen_rows = [
        (i, generate_text(900 + i, 4, LANGUAGES[code]).upper() + " ### 42")
        for i, code in enumerate(codes)
    ]
    rows = [*unseen_rows, (500, "12 + 34 🙂"), *make_edge_case_rows()]
    predictions = identify_languages(table(spark, rows), model).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(
        doc_id for doc_id, _ in rows
    )
    by_id = {row.doc_id: row for row in predictions}
    assert [by_id[i].lang_pred for i in range(60)] == codes
    assert {row.doc_id for row in predictions if row[1:] == ("und", 0)} == {
        500,
        1000,
        1001,
        1002,
        1003,
    }
    assert all(0 <= row.score <= 1 for row in predictions)


def test_language_id_handles_empty_inputs(spark):
    model = fit_language_identifier(
        table(spark, [], LABELLED_TEXT_SCHEMA), resolve_tokenizer_path(PIECE_MODEL)
    )
    assert identify_languages(table(spark, [(1, "text")]), model).collect() == [
        (1, "und", 0.0)
    ]
    assert identify_languages(table(spark, []), model).collect() == []
