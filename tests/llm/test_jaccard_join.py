import random
import re
from itertools import combinations

import pytest

from feira.llm.jaccard_join import find_near_duplicate_components, find_similar_pairs
from tests.llm.support import (
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    table,
)


def shingles(text: str | None, width: int) -> set:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def brute_force_similar_pairs(
    texts: dict[int, str | None], width: int, percent: int
) -> set[tuple[int, int]]:
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    pairs = combinations(sorted(doc_id for doc_id in sets if sets[doc_id]), 2)
    return {
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    }


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate edited copies of texts in varying lengths, straddling similarity thresholds and band boundaries."""
    rng, texts = random.Random(seed), []
    for length in (5, 7, 8, 12, 20, 21, 36, 40, 68, 75, 132, 150, 300):
        words = generate_text(seed + length, length).split()
        for _ in range(12 if length == 150 else 6):
            variant = words[: length - rng.randint(0, length // 4)]
            for _ in range(rng.randint(0, length // 30)):
                variant[rng.randrange(len(variant))] = f"edit{rng.random()}"
            texts.append(" ".join(variant))
    return texts


def test_connected_components_match_brute_force(spark):
    chain_words = generate_text(7, 400).split()
    shared_prefix = generate_text(8, 60)
    texts = [
        *generate_near_duplicates(1),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)),
        *(
            f"{shared_prefix} {generate_text(100 + suffix_length, suffix_length)}"
            for suffix_length in range(3, 40, 3)
        ),
        *["a b c d e f g h", "A b\tc d\ne f G", "two words", "two words two", None, ""],
    ]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_rows()]
    by_id = {doc_id: text for doc_id, text in rows if doc_id is not None}
    roots = {doc_id: doc_id for doc_id in by_id}
    for a, b in brute_force_similar_pairs(by_id, 5, 75):
        low, high = sorted((roots[a], roots[b]))
        roots = {
            doc_id: low if root == high else root for doc_id, root in roots.items()
        }

    expected = [
        (doc_id, len(shingles(text, 5)), roots[doc_id])
        for doc_id, text in by_id.items()
    ]
    assert to_sorted_tuples(
        find_near_duplicate_components(table(spark, rows))
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize(("width", "percent"), [(5, 75), (1, 60), (2, 90)])
def test_similar_pairs_match_brute_force(spark, width, percent):
    texts = dict(enumerate(generate_near_duplicates(width)))
    pairs, members = find_similar_pairs(
        table(spark, texts.items()), width, percent / 100
    )
    set_id_by_doc = {row.doc_id: row.set_id for row in members.collect()}
    assert all(
        shingles(texts[doc_id], width) == shingles(texts[set_id], width)
        for doc_id, set_id in set_id_by_doc.items()
    )
    expected = brute_force_similar_pairs(
        {set_id: texts[set_id] for set_id in set_id_by_doc.values()}, width, percent
    )
    assert len(expected) > 20
    assert sorted(tuple(sorted(row[:2])) for row in pairs.collect()) == sorted(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_components(table(spark, [])).collect() == []
