"""Tests for the block matrix nearest-neighbour join against exact search."""

import math

import numpy as np
import pytest

from leadlight.llm.neighbours import QuantisedVectors, nearest_neighbours
from tests.llm.corpora import sort_rows, collect_sorted_rows
from tests.support import make_df


def make_vectors_df(spark, rows):
    schema = "vec_id long, embedding array<double>, score int, rank int, row int"
    return make_df(spark, [(*row, None, 1, 2) for row in rows], schema)


def exact_search(queries, candidates, k):
    def filter_valid(rows):
        return [
            (vec_id, vector)
            for vec_id, vector in rows
            if vec_id is not None
            and vector
            and None not in vector
            and all(map(math.isfinite, vector))
            and any(vector)
        ]

    scores_by_query = {}
    for query_id, query in filter_valid(queries):
        for vec_id, vector in filter_valid(candidates):
            score = 0.0
            for x, y in zip(query, vector):
                score += x * y
            scores = scores_by_query.setdefault(query_id, {})
            scores[vec_id] = max(score, scores.get(vec_id, -math.inf))
    return sort_rows(
        (query_id, rank, vec_id, scores[vec_id])
        for query_id, scores in scores_by_query.items()
        for rank, vec_id in enumerate(
            sorted(
                scores.keys() - {query_id},
                key=lambda candidate_id: (-scores[candidate_id], candidate_id),
            )[:k],
            1,
        )
    )


def make_edge_case_vectors():
    rng = np.random.default_rng(5)
    random_vectors = (
        rng.standard_normal((300, 12)) * np.exp(rng.standard_normal((300, 1)))
    ).tolist()
    # The differences between these vectors are far below the resolution of 8-bit quantisation.
    near_identical_vectors = (3 + rng.standard_normal((60, 12)) * 1e-5).tolist()
    rows = list(
        enumerate([*random_vectors, *near_identical_vectors, *[[-4.0] * 12] * 150])
    )
    invalid_vectors = [
        None,
        [],
        [0.0] * 12,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf],
    ]
    rows += [(1000 + 20 * i, vector) for i, vector in enumerate(invalid_vectors)]
    return rows + [
        (None, [9.0] * 12),
        (2000, [5.0, -1.0]),
        rows[40],
        (60, [2.0] * 12),
        (301, [3.1] * 12),
    ]


@pytest.mark.parametrize("block_components", [1 << 21, 12 * 90])
def test_neighbours_match_exact_search(spark, block_components):
    rows = make_edge_case_vectors()
    queries = [row for row in rows if row[0] is None or row[0] % 4 == 0]
    result_df = nearest_neighbours(
        make_vectors_df(spark, queries),
        make_vectors_df(spark, rows),
        20,
        block_components,
    )
    assert collect_sorted_rows(
        result_df, "query_id", "rank", "vec_id", "score"
    ) == exact_search(queries, rows, 20)


def test_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    small_df = make_vectors_df(spark, [(1, [1.0]), (2, [-2.0])])
    empty_df = make_vectors_df(spark, [])
    assert collect_sorted_rows(
        nearest_neighbours(small_df, small_df), "query_id", "vec_id", "score"
    ) == [(1, 2, -2.0), (2, 1, -2.0)]
    assert (
        nearest_neighbours(small_df, empty_df).count()
        == nearest_neighbours(empty_df, empty_df).count()
        == 0
    )
    single_row_df = small_df.filter("vec_id = 1")
    assert nearest_neighbours(single_row_df, single_row_df).count() == 0


def test_quantisation_error_bounds_are_valid_and_tight():
    left, right = np.random.default_rng(6).standard_normal((2, 200, 64))
    lower, upper = QuantisedVectors.of(left).score_bounds(QuantisedVectors.of(right))
    exact = left @ right.T
    assert (lower <= exact).all() and (exact <= upper).all()
    assert (upper - lower).mean() < 0.25 * exact.std()
