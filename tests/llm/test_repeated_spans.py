import random
import re
from collections import Counter

import pytest

from feira.llm.repeated_spans import strip_repeated_text, remove_repeated_spans
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    table,
)


def brute_force_repeated_spans(rows: list[tuple], min_bytes: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        text[offset : offset + min_bytes]
        for _, text in texts
        for offset in range(len(text) - min_bytes + 1)
    )
    results = []
    for doc_id, text in texts:
        mask = bytearray(len(text))
        for offset in range(len(text) - min_bytes + 1):
            if window_counts[text[offset : offset + min_bytes]] > 1:
                mask[offset : offset + min_bytes] = b"x" * min_bytes
        retained_bytes = bytes(
            byte
            for byte, is_repeated in zip(text, mask, strict=True)
            if not is_repeated
        )
        results.append(
            (
                doc_id,
                len(text),
                [match.span() for match in re.finditer(b"x+", mask)],
                retained_bytes,
            )
        )
    return results


def collect_repeated_spans(spark, rows: list[tuple], min_bytes: int) -> list[tuple]:
    result = remove_repeated_spans(table(spark, rows), min_bytes).collect()
    return to_sorted_tuples(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result
    )


def test_span_byte_offsets_match_brute_force(spark):
    rng = random.Random(3)
    source = generate_text(3, 3000, "ka lö mi nu pé ra si tu")
    texts = [
        f"{bracket}{generate_text(size, 200)[:size]}{bracket}"
        for size in (399, 400, 401, 470)
        for bracket in "[]"
    ]
    for i in range(60):
        start = rng.randrange(len(source))
        excerpt = source[start : start + rng.randint(300, 1200)]
        texts.append(
            generate_text(1000 + i, rng.choice([0, 3, 90]))
            + excerpt
            + generate_text(2000 + i, i % 50)
        )
    text_to_split = generate_text(5, 200)[:600]
    texts += [
        text_to_split[:300],
        text_to_split[300:],
        text_to_split,
        "z" * 400,
        "y" * 401,
        "abc " * 500 + "end",
        generate_text(6, 90) * 2,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    assert collect_repeated_spans(spark, rows, 400) == to_sorted_tuples(
        brute_force_repeated_spans(rows, 400)
    )


@pytest.mark.parametrize("size", [2, 13, 16])
def test_small_thresholds_match_brute_force_on_repetitive_random_text(spark, size):
    rng = random.Random(size)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randint(0, 120))))
        for doc_id in range(40)
    ]
    assert collect_repeated_spans(spark, rows, size) == to_sorted_tuples(
        brute_force_repeated_spans(rows, size)
    )


def test_strip_repeated_text_preserves_columns_and_utf8_boundaries(spark):
    # The two accented letters share their leading UTF-8 byte, so that byte is part of the repeated span.
    rows = [
        (1, "<0123456789é>"),
        (2, "(0123456789è)"),
        (3, "0123456789"),
        (4, None),
        (5, ""),
    ]
    stripped_df = strip_repeated_text(table(spark, rows), 10)
    assert stripped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert to_sorted_tuples(stripped_df.select("doc_id", "text")) == [
        (1, "<>"),
        (2, "()"),
        (4, None),
        (5, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(table(spark, [])).collect() == []
