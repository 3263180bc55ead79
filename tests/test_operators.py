"""Tests comparing the DataFrame operators with brute-force results on data with hot keys, ties and nulls."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date
from functools import cache
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from feira.operators.calendar import fill_missing_days
from feira.operators.components import NotConvergedError, find_component_roots
from feira.operators.cooccurrence import find_frequent_pairs
from feira.operators.differences import diff_rows
from feira.operators.joins import lookup_join
from feira.operators.medians import MAX_VALUES, exact_medians
from feira.operators.merging import deduplicate_keep_last, upsert
from feira.operators.ranking import count_below, number_rows
from feira.operators.similarity import find_nearest_text, group_by_single_typo
from feira.storage.frames import create_local_df
from tests.support import count_tuples


@pytest.fixture
def draw() -> random.Random:
    return random.Random(7)


@cache
def edits(one: str, other: str) -> int:
    if not one or not other:
        return len(one + other)
    substitution_cost = edits(one[1:], other[1:]) + (one[0] != other[0])
    return min(substitution_cost, edits(one[1:], other) + 1, edits(one, other[1:]) + 1)


@pytest.mark.parametrize(
    ("how", "match_nulls", "expected"),
    [
        ("left", False, {("a", 1), ("b", None), (None, None)}),
        ("left", True, {("a", 1), ("b", None), (None, 0)}),
        ("inner", False, {("a", 1)}),
        ("semi", True, {("a",), (None,)}),
        ("anti", False, {("b",), (None,)}),
    ],
)
def test_lookup_join_matches_null_keys_only_when_enabled(
    spark, how, match_nulls, expected
):
    df = create_local_df(spark, [("a",), ("b",), (None,)], "key string")
    lookup_df = create_local_df(
        spark, [("a", 1), ("", 2), (None, 0)], "key string, value int"
    )
    assert count_tuples(lookup_join(df, lookup_df, "key", how, match_nulls)) == Counter(
        expected
    )


def test_deduplicate_keep_last_takes_all_values_from_one_row(spark):
    rows = [("a", 1, "x"), ("a", 2, None), (None, None, "y"), (None, 0, "z")]
    deduplicated_df = deduplicate_keep_last(
        create_local_df(spark, rows, "key string, line int, value string"),
        ["key"],
        ["line"],
    )
    assert count_tuples(deduplicated_df) == Counter([("a", 2, None), (None, 0, "z")])


def test_upsert_prefers_batch_rows_and_is_idempotent(spark):
    schema = "key string, line int, value string"
    existing_df = create_local_df(
        spark, [("a", 9, "old"), ("b", 1, "older"), ("b", 2, "old")], schema
    )
    batch_df = create_local_df(spark, [("a", 1, "new"), ("c", 1, "new")], schema)
    merged_df = upsert(existing_df, batch_df, ["key"], ["line"])
    expected = [
        ("a", 1, "new", "updated"),
        ("b", 2, "old", "kept"),
        ("c", 1, "new", "inserted"),
    ]
    assert count_tuples(merged_df) == Counter(expected)
    target_df = merged_df.drop("action")
    for next_batch_df in (batch_df, batch_df.limit(0)):
        assert count_tuples(
            upsert(target_df, next_batch_df, ["key"], ["line"]).drop("action")
        ) == count_tuples(target_df)


def test_rows_are_numbered_across_partitions(spark, settings, draw):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    values = draw.sample(range(10_000), 500)
    numbered_df = number_rows(
        create_local_df(spark, zip(values), "value int"), [F.desc("value")], "place"
    )
    expected = [
        (value, row_number)
        for row_number, value in enumerate(sorted(values, reverse=True), 1)
    ]
    assert count_tuples(numbered_df) == Counter(expected)


def test_count_below(spark, draw):
    rows = [
        (draw.choice(["a", None]), draw.choice([1, draw.randrange(-50, 50)]))
        for _ in range(400)
    ]
    expected = {
        (key, value, sum(k == key and v < value for k, v in rows))
        for key, value in rows
    }
    counts_df = count_below(
        create_local_df(spark, rows, "key string, value int"), ["key"], "value", span=7
    )
    assert count_tuples(counts_df) == Counter(expected)


@pytest.mark.parametrize("max_values", [1, 100, MAX_VALUES])
def test_medians_are_exact_regardless_of_max_values(spark, draw, max_values):
    groups = {
        "large and even": [draw.expovariate(1) for _ in range(120_000)],
        "large and odd": [draw.random() for _ in range(60_001)],
        "two heaps": [0.0] * 30_000 + [1.0] * 30_000,
        "a heap in the middle": [0.5] * 500
        + [draw.gauss(0.5, 1e-9) for _ in range(500)],
        "far outliers": [-1e30, 1e10, 1e20, *(draw.random() for _ in range(301))],
        "with nulls": [None, None, None, 1.0, 4.0],
        "only nulls": [None],
        None: [3.0, 1.0, 2.0, 9.0],
    }
    df = create_local_df(
        spark,
        ((key, value) for key in groups for value in groups[key]),
        "key string, value double",
    )
    non_null_values = {
        key: [value for value in values if value is not None]
        for key, values in groups.items()
    }
    expected = {
        key: statistics.median(values) if values else None
        for key, values in non_null_values.items()
    }
    assert count_tuples(
        exact_medians(df, ["key"], {"median": "value"}, max_values)
    ) == Counter(expected.items())


def test_median_range_narrowing_rejects_non_finite_bounds(spark):
    df = create_local_df(
        spark, [("a", 1.0), ("a", 2.0), ("a", float("inf"))], "key string, value double"
    )
    with pytest.raises(ValueError, match="not finite"):
        exact_medians(df, ["key"], {"median": "value"}, max_values=1)


def test_missing_days_are_filled_per_group(spark):
    rows = [
        ("a", date(2024, 2, 28), 5),
        ("a", date(2024, 3, 1), 7),
        ("b", date(2020, 1, 1), 1),
    ]
    filled_df = fill_missing_days(
        create_local_df(spark, rows, "key string, day date, n int"),
        "day",
        ["n"],
        ["key"],
    )
    assert count_tuples(filled_df) == Counter([*rows, ("a", date(2024, 2, 29), 0)])


def test_connected_components_handle_long_chains_and_hubs(spark, draw):
    chain = draw.sample(range(60), 60)
    spokes = range(100, 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, spoke) for spoke in spokes),
        (500, 500),
        (501, None),
    ]
    roots_df = find_component_roots(
        create_local_df(spark, edges * 2, "one int, other int")
    )
    expected = [
        *((node, 0) for node in range(1, 60)),
        *((node, 100) for node in (*spokes[1:], 999)),
    ]
    assert count_tuples(roots_df) == Counter(expected)


def test_connected_components_raise_when_not_converged(spark):
    chain_df = create_local_df(
        spark, [(node, node + 1) for node in range(20)], "one int, other int"
    )
    with pytest.raises(NotConvergedError):
        find_component_roots(chain_df, max_passes=1)


@pytest.mark.parametrize(("min_shared", "small_basket"), [(3, 256), (3, 4), (1, 4)])
def test_frequent_pairs_match_brute_force_regardless_of_basket_size_threshold(
    spark, draw, min_shared, small_basket
):
    basket_items = [
        (draw.choice([0, draw.randrange(5), draw.randrange(60)]), draw.randrange(40))
        for _ in range(450)
    ]
    baskets = defaultdict(set)
    for basket, item in basket_items:
        baskets[basket].add(item)
    support = Counter(item for items in baskets.values() for item in items)
    pair_counts = Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )
    expected = [
        (a, b, count, support[a], support[b])
        for (a, b), count in pair_counts.items()
        if count >= min_shared
    ]

    pairs_df = find_frequent_pairs(
        create_local_df(spark, basket_items, "basket int, item int"),
        min_shared,
        small_basket,
    )
    assert count_tuples(
        pairs_df.select("item_a", "item_b", "shared", "baskets_a", "baskets_b")
    ) == Counter(expected)


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_nearest_text_matches_brute_force(spark, draw, max_edits):
    def generate_texts(count: int) -> set[tuple[str, str]]:
        return {
            (draw.choice("xy"), "".join(draw.choices("abç😀", k=draw.randrange(1, 9))))
            for _ in range(count)
        }

    queries = generate_texts(250)
    candidates = generate_texts(60)
    best_matches = {
        (key, text): min(
            (edits(text, other), other) for k, other in candidates if k == key
        )
        for key, text in queries
    }
    expected = [
        (*query, nearest, distance)
        for query, (distance, nearest) in best_matches.items()
        if distance <= max_edits
    ]
    input_dfs = (
        create_local_df(spark, rows, "key string, text string")
        for rows in (queries, candidates)
    )
    assert count_tuples(
        find_nearest_text(*input_dfs, ["key"], "text", max_edits)
    ) == Counter(expected)


def test_rows_within_one_typo_share_a_group(spark, draw):
    texts = {
        (draw.choice("xy"), "".join(draw.choices("abc", k=draw.randrange(1, 9))))
        for _ in range(150)
    }
    rows = [(label, *text) for label, text in enumerate(sorted(texts))]

    def get_deletion_variants(text: str) -> set[str]:
        return {text[:i] + text[i + 1 :] for i in range(len(text) + 1)}

    groups_df = group_by_single_typo(
        create_local_df(spark, rows, "label int, key string, text string"),
        "key",
        "text",
        "label",
    )
    groups = (
        groups_df.groupBy("group")
        .agg(F.collect_list("label").alias("labels"))
        .collect()
    )
    actual_pairs = {
        (one, other)
        for group in groups
        for one in group.labels
        for other in group.labels
        if one < other
    }
    all_pairs = combinations(sorted(rows), 2)
    assert actual_pairs == {
        (m, n)
        for (m, k, t), (n, key, text) in all_pairs
        if k == key and get_deletion_variants(t) & get_deletion_variants(text)
    }


def test_diff_rows_handles_nulls_duplicates_and_added_column(spark):
    before = [
        ("same", 1),
        ("gone", 1),
        ("emptied", 1),
        ("doubled", 1),
        ("noted", 1),
        (None, 1),
    ]
    after = [
        ("same", 1, None),
        ("emptied", None, None),
        *[("doubled", 1, None)] * 2,
        ("noted", 1, "x"),
        (None, 2, ""),
    ]
    changes_df = diff_rows(
        create_local_df(spark, before, "key string, value int"),
        create_local_df(spark, after, "key string, value int, note string"),
        ["key"],
    )
    assert count_tuples(changes_df) == Counter(
        [
            ("gone", "removed", None, 1, 0),
            ("emptied", "changed", "value", 1, 1),
            ("doubled", "added", None, 0, 1),
            ("noted", "changed", "note", 1, 1),
            (None, "changed", "value,note", 1, 1),
        ]
    )
