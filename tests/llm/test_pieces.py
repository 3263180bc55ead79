from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from feira.llm.lattice import Lattice, PieceTrie
from feira.llm.pieces import Segmenter, decode_pieces, encode_pieces, piece_scores
from feira.llm.queries import PIECE_MODEL
from feira.llm.vocabularies import resolve_tokenizer_path
from tests.llm.support import (
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    table,
)


@pytest.fixture(scope="module")
def model() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))


def all_segmentations(model: SentencePieceProcessor, text: str) -> list[list[int]]:
    if not text:
        return [[]]
    prefixes = {
        size: [piece_id]
        for size in range(1, len(text) + 1)
        if (piece_id := model.piece_to_id(text[:size]))
    }
    prefixes.setdefault(
        1, [model.piece_to_id(f"<0x{byte:02X}>") for byte in text[0].encode()]
    )
    return [
        prefix + suffix
        for size, prefix in prefixes.items()
        for suffix in all_segmentations(model, text[size:])
    ]


def test_n_best_search_matches_brute_force_ranking(model):
    scores = piece_scores(model, PieceTrie(model).ordinary)
    texts = ["the cat sat", "aaaaaaa", "a  b\nc d e f g", "é\U00020000x", "a", ""]
    for n_best in (1, 3, 12):
        results = (
            Segmenter(resolve_tokenizer_path(PIECE_MODEL), n_best)(pa.array(texts))
            .field("best")
            .to_pylist()
        )
        for text, best_paths in zip(texts, results, strict=True):
            all_scores = {
                tuple(ids): scores[ids].sum()
                for ids in all_segmentations(model, model.normalize(text))
            }
            assert [path["score"] for path in best_paths] == sorted(
                all_scores.values(), reverse=True
            )[:n_best]
            assert [all_scores.pop(tuple(path["ids"])) for path in best_paths] == [
                path["score"] for path in best_paths
            ]


def test_n_best_with_unigram_scores_matches_sentencepiece(model, tmp_path, monkeypatch):
    # Append a trainer spec with the unigram model type so SentencePiece searches the same pieces by their scores.
    path = tmp_path / "unigram.model"
    path.write_bytes(
        Path(resolve_tokenizer_path(PIECE_MODEL)).read_bytes() + b"\x12\x02\x18\x01"
    )
    unigram = SentencePieceProcessor(model_file=str(path))
    scores = np.array(model.get_score(list(range(len(model)))))
    monkeypatch.setattr("feira.llm.pieces.piece_scores", lambda *_: scores)
    texts = [generate_text(seed, 12) for seed in range(20)]
    for text, best_paths in zip(
        texts,
        Segmenter(str(path), 5)(pa.array(texts)).field("best").to_pylist(),
        strict=True,
    ):
        assert [candidate["score"] for candidate in best_paths] == [
            scores[ids].sum() for ids in unigram.nbest_encode(text, nbest_size=5)
        ]


def test_forward_algorithm_sums_over_all_segmentations(model):
    trie = PieceTrie(model)
    words = ["▁nothing", "▁é\U00020000", ""]
    scores = np.random.default_rng(0).normal(-5, 2, trie.size)
    lattice = Lattice(trie, pa.array(words))
    expected_counts = np.zeros(trie.size)
    for word, log_total in zip(
        words, lattice.forward(scores, np.logaddexp)[lattice.lasts], strict=True
    ):
        paths = all_segmentations(model, word)
        assert log_total == pytest.approx(
            np.logaddexp.reduce([scores[ids].sum() for ids in paths])
        )
        for ids in paths:
            np.add.at(expected_counts, ids, np.exp(scores[ids].sum() - log_total))
    assert np.allclose(
        np.bincount(lattice.pieces, lattice.edge_probabilities(scores), trie.size),
        expected_counts,
    )


def test_edge_case_rows_round_trip(spark, model):
    rows = make_edge_case_rows()
    path = resolve_tokenizer_path(PIECE_MODEL)
    encoded = encode_pieces(table(spark, rows), path, n_best=3)
    assert to_sorted_tuples(decode_pieces(encoded, path)) == to_sorted_tuples(
        (doc_id, text or "") for doc_id, text in rows
    )
    for row in encoded.collect():
        assert row.round_trip and row.n_pieces == len(row.ids)
        assert all(
            model.decode(alternative.ids) == dict(rows)[row.doc_id]
            for alternative in row.alternatives
        )
    assert encode_pieces(table(spark, []), path).collect() == []


def test_literal_whitespace_marker_reports_failed_round_trip():
    assert Segmenter(resolve_tokenizer_path(PIECE_MODEL), 1)(pa.array(["a▁b"])).field(
        "round_trip"
    ).to_pylist() == [False]


def test_decode_handles_arbitrary_ids(spark, model):
    sequences = [
        [1, *model.encode("so it"), 2],
        [0, 272],
        [35, 272],
        [200, 272],
        [28705, 272],
        [],
    ]
    df = table(
        spark,
        [*enumerate(sequences), (10, None), (11, [None, 99_999, -1])],
        "doc_id long, ids array<int>",
    )
    decoded = dict(decode_pieces(df, resolve_tokenizer_path(PIECE_MODEL)).collect())
    assert decoded == dict(enumerate(map(model.decode, sequences))) | {
        10: "",
        11: model.decode([0, 0, 0]),
    }
