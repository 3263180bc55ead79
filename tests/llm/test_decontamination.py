import re

import pytest

from feira.llm import workspace
from feira.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    table,
)

BENCHMARK_WORDS = generate_text(1, 30).split()
BENCHMARK_ITEMS = [
    (9, " ".join(BENCHMARK_WORDS)),
    (9, " ".join(BENCHMARK_WORDS)),
    (10, " ".join(BENCHMARK_WORDS[15:])),
    (2, "Café, naïve!"),
    (3, "solo"),
    (4, "la la la la"),
    (None, "an item without any id"),
    (5, None),
    (6, "?!"),
    (7, generate_text(-2, 90)),
]
TEXTS = [
    "-".join(BENCHMARK_WORDS).upper(),
    " ".join(BENCHMARK_WORDS[:9]),
    " ".join([*BENCHMARK_WORDS[:10], "gap", *BENCHMARK_WORDS[20:]]),
    " ".join([*BENCHMARK_WORDS[:5], "changed", *BENCHMARK_WORDS[6:15]]),
    " ".join(BENCHMARK_WORDS[5:10] + BENCHMARK_WORDS[:7]),
    "CAFÉ naïve, Café_naïve solo",
    "la la la, then la la la la la",
    "An item without any ID.",
]


def brute_force_contamination(text: str | None) -> tuple:
    def tokenize(value: str | None) -> list[bytes]:
        return re.findall(rb"[a-z0-9\x80-\xff]+", (value or "").encode().lower())

    doc_words = tokenize(text)
    hit_mask = bytearray(len(doc_words))
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in BENCHMARK_ITEMS
    ):
        n = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)
        } - {()}
        for i in range(len(doc_words)):
            if tuple(doc_words[i : i + n]) in ngrams:
                hit_mask[i : i + n] = b"x" * n
                matched_ids.add(item_id)
    spans = [match.span() for match in re.finditer(b"x+", hit_mask)]
    return (
        len(doc_words),
        hit_mask.count(b"x"),
        spans,
        sorted(map(str, matched_ids - {None})),
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_contamination_matches_brute_force(spark, settings, monkeypatch, broadcasts):
    if not broadcasts:
        monkeypatch.setattr(workspace, "BROADCAST_BYTES", -1)
        settings(
            {
                f"spark.sql.{scope}autoBroadcastJoinThreshold": "-1"
                for scope in ("", "adaptive.")
            }
        )
    rows = [*enumerate(TEXTS), (None, "solo"), *make_edge_case_rows()]
    results = find_contamination(
        table(spark, rows), table(spark, BENCHMARK_ITEMS, "item_id long, text string")
    ).collect()
    actual = (
        (row.doc_id, row.n_words, row.n_hit, list(map(tuple, row.spans)), row.item_ids)
        for row in results
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, *brute_force_contamination(text)) for doc_id, text in rows
    )


def test_handles_empty_inputs(spark):
    docs = table(spark, enumerate(TEXTS))
    clean_docs = drop_contaminated(docs, table(spark, [], "item_id long, text string"))
    assert clean_docs.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
    ] and to_sorted_tuples(clean_docs) == to_sorted_tuples(docs)
    assert (
        find_contamination(
            table(spark, []), table(spark, BENCHMARK_ITEMS, "item_id long, text string")
        ).collect()
        == []
    )
