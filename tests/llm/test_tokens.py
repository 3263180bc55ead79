import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from feira.llm import tasks
from feira.llm.token_counts import TokenCounter, count_tokens
from feira.llm.token_files import (
    Encoder,
    pack_ids,
    read_token_files,
    read_token_range,
    unpack_ids,
    write_token_files,
)
from feira.llm.vocabularies import (
    join_word_chunks,
    load_tokenizer,
    get_token_byte_lengths,
    resolve_tokenizer_path,
)
from tests.llm.support import to_sorted_tuples, make_edge_case_rows, table

FRAGMENTS = [
    *" \n\t  .'aAsé7Σ́中🙂",
    "  ",
    "'ll",
    "the",
    "ing",
    "<|endoftext|>",
    "<|",
    "aaaa",
]


def encode_with_reference_tokenizer(
    name: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def jumbles(seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 25))) for _ in range(1500)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_bpe_token_counts_match_reference_when_cache_overflows(monkeypatch, name):
    monkeypatch.setattr(tasks, "MEMO_BYTES", 100_000)
    counter = TokenCounter(resolve_tokenizer_path(name))
    for texts in map(jumbles, range(4)):
        assert counter(pa.array(texts)).to_pylist() == list(
            map(len, encode_with_reference_tokenizer(name, texts))
        )


def test_count_tokens_handles_edge_cases(spark):
    rows = make_edge_case_rows()
    path = resolve_tokenizer_path("word_bpe_49k.json")
    encoded = encode_with_reference_tokenizer(
        "word_bpe_49k.json", [text for _, text in rows]
    )
    expected = [
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in zip(rows, encoded)
    ]
    assert to_sorted_tuples(count_tokens(table(spark, rows), path)) == to_sorted_tuples(
        expected
    )
    assert count_tokens(table(spark, []), path).collect() == []


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    texts = [*jumbles(9), *(text or "" for _, text in make_edge_case_rows())]
    ids, lengths = Encoder(resolve_tokenizer_path(name), 0)(pa.array(texts))
    expected = [
        [*doc_tokens, 0] for doc_tokens in encode_with_reference_tokenizer(name, texts)
    ]
    assert ids.tolist() == [token for doc_tokens in expected for token in doc_tokens]
    assert lengths.tolist() == list(map(len, expected))


def test_word_chunks_are_joined_only_at_recoverable_boundaries():
    chunks = pa.array(["one", " two", "\nthree", "four", " five ", " six"])
    assert join_word_chunks(chunks).to_pylist() == [
        b"one two\nthree",
        b"four five ",
        b" six",
    ]


def test_token_byte_lengths_require_lossless_tokenizer():
    tokenizer = load_tokenizer(resolve_tokenizer_path("byte_bpe_50k.json"))
    text = "café  🙂<|endoftext|>\n"
    assert get_token_byte_lengths(tokenizer)[tokenizer.encode(text).ids].sum() == len(
        text.encode()
    )
    assert (
        get_token_byte_lengths(
            load_tokenizer(resolve_tokenizer_path("word_bpe_49k.json"))
        )
        is None
    )


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 31])
def test_bit_packed_ids_have_expected_size_and_support_random_access(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 101)
    packed = pack_ids(ids, bits)
    assert len(packed) == (101 * bits + 7) // 8
    for start, stop in [(0, 101), (100, 101), (33, 70), (8, 8)]:
        assert (
            unpack_ids(packed, bits, start, stop).tolist() == ids[start:stop].tolist()
        )


def test_token_files_store_documents_in_order(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
        }
    )
    rows = sorted(make_edge_case_rows(), key=lambda row: row[0] or 0)
    write_token_files(
        table(spark, rows),
        resolve_tokenizer_path("byte_bpe_50k.json"),
        str(tmp_path),
        end_id=0,
    )
    stream, expected = [], []
    for (doc_id, _), ids in zip(
        rows,
        encode_with_reference_tokenizer(
            "byte_bpe_50k.json", [text for _, text in rows]
        ),
    ):
        expected.append(
            (
                doc_id,
                len(stream),
                len(ids) + 1,
                zlib.crc32(np.array([*ids, 0], "<u4")),
                [*ids, 0],
            )
        )
        stream += [*ids, 0]
    assert to_sorted_tuples(read_token_files(spark, str(tmp_path))) == to_sorted_tuples(
        expected
    )
    for start, stop in [(0, 1), (40, 900), (len(stream) - 5, len(stream) + 5)]:
        parts = sorted(read_token_range(spark, str(tmp_path), start, stop).collect())
        assert [token for part in parts for token in part.ids] == stream[start:stop]


def test_empty_input_writes_empty_token_stream(spark, tmp_path):
    write_token_files(
        table(spark, []),
        resolve_tokenizer_path("byte_bpe_50k.json"),
        str(tmp_path),
        end_id=0,
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
