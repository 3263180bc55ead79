import math

import numpy as np
import pytest

from feira.llm import neighbours
from feira.llm.neighbours import Quantised, nearest_neighbours, score_bounds
from tests.llm.support import to_sorted_tuples, table

SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("dimensions", [1, 64, 1500])
def test_exact_scores_are_within_bounds(dimensions):
    rng = np.random.default_rng(dimensions)
    left, right = rng.normal(size=(2, 50, dimensions)) * 10.0 ** rng.integers(
        -20, 20, (2, 50, 1)
    )
    lower, upper = score_bounds(Quantised.of(left), Quantised.of(right))
    assert (lower <= left @ right.T).all() and (left @ right.T <= upper).all()


@pytest.mark.parametrize("block_rows", [40, 8192])
def test_has_full_recall_and_breaks_ties_by_smaller_id(spark, monkeypatch, block_rows):
    monkeypatch.setattr(neighbours, "MERGE_FAN_IN", 3)
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 16)) * rng.uniform(0.5, 2, (300, 1))).astype(
        np.float32
    )
    vectors[::3] = vectors[0]
    valid_vectors = dict(enumerate(vectors.tolist()))
    invalid_vectors = [
        None,
        [],
        [0.0] * 16,
        *([1.0] * 15 + [value] for value in (None, math.nan, math.inf, -math.inf)),
    ]
    df = table(
        spark,
        [
            *valid_vectors.items(),
            (5, valid_vectors[5]),
            (None, valid_vectors[1]),
            *enumerate(invalid_vectors, 300),
        ],
        SCHEMA,
    )

    expected = []
    for query_id in range(0, 300, 5):
        scores = np.cumsum(
            vectors.astype(np.float64) * valid_vectors[query_id], axis=1
        )[:, -1].tolist()
        top_k = sorted(
            set(valid_vectors) - {query_id},
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )[:20]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        ]
    queries = df.filter("vec_id % 5 = 0 OR vec_id >= 300")
    assert to_sorted_tuples(
        nearest_neighbours(queries, df, 20, block_rows)
    ) == to_sorted_tuples(expected)


def test_handles_few_candidates_mismatched_dimensions_and_empty_inputs(spark):
    df = table(spark, [(1, [1.0, 0.0]), (2, [-2.0, 1.0]), (3, [1.0, 1.0, 1.0])], SCHEMA)
    assert to_sorted_tuples(nearest_neighbours(df, df, 20)) == [
        (1, 1, 2, -2.0),
        (2, 1, 1, -2.0),
    ]
    assert nearest_neighbours(df, table(spark, [], SCHEMA), 20).collect() == []
    assert nearest_neighbours(table(spark, [], SCHEMA), df, 20).collect() == []
