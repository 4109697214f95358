"""Tests that each search operator returns the same results as a brute-force search."""

import numpy as np
import pyarrow as pa
import pytest

from reviewloom.kernels.geometry import find_candidate_cells
from reviewloom.operators.search import cosine, inner_product, sparse
from reviewloom.sources.scratch import materialize
from tests.comparing import assert_rows
from tests.samples import make_df

pytestmark = pytest.mark.usefixtures("any_limits")

QUERIES, ITEMS = 50, 160
DEPTHS = [1, 3, 5, 12] * (QUERIES // 4) + [5] * (QUERIES % 4)


def brute_force_search(scores: np.ndarray, allowed_mask: np.ndarray) -> list[tuple]:
    scores = scores.round(9)
    return [
        (f"q{query}", rank, f"i{item:03}", scores[query, item])
        for query, depth in enumerate(DEPTHS)
        for rank, item in enumerate(
            sorted(
                np.flatnonzero(allowed_mask[query]),
                key=lambda item: -scores[query, item],
            )[:depth],
            1,
        )
    ]


def materialize_search_tables(
    spark, queries: list[tuple], items: list[tuple], vector_schema: str
) -> list:
    queries = [(f"q{i}", DEPTHS[i], *row) for i, row in enumerate(queries)]
    items = [(f"i{i:03}", *row) for i, row in enumerate(items)]
    return [
        materialize(
            make_df(spark, queries, f"query string, depth int, {vector_schema}"),
            "queries",
        ),
        materialize(make_df(spark, items, f"item string, {vector_schema}"), "items"),
    ]


def make_dense_tables(spark, *matrices: np.ndarray) -> list:
    rows = ([(vector,) for vector in matrix.tolist()] for matrix in matrices)
    return materialize_search_tables(spark, *rows, "weights array<double>")


def make_sparse_tables(spark, *matrices: np.ndarray) -> list:
    rows = (
        [
            ([f"t{term}" for term in np.flatnonzero(row)], row[row > 0].tolist())
            for row in matrix
        ]
        for matrix in matrices
    )
    return materialize_search_tables(
        spark, *rows, "terms array<string>, weights array<double>"
    )


def generate_exclusions(spark, rng: np.random.Generator) -> tuple:
    """Return a DataFrame of randomly excluded (query, item) pairs and a mask of the allowed pairs.

    One query excludes nearly all items and another excludes all of them.
    """
    excluded_mask = rng.random((QUERIES, ITEMS)) < 0.2
    excluded_mask[2, :-2] = excluded_mask[3] = True
    pairs = [(f"q{query}", f"i{item:03}") for query, item in np.argwhere(excluded_mask)]
    return make_df(spark, pairs, "query string, item string"), ~excluded_mask


def select_ranking_columns(matches):
    return matches.select("query", "rank", "item", "score")


def test_inner_product_search_with_duplicates_zero_vectors_and_exclusions(spark):
    rng = np.random.default_rng(1)
    queries = rng.normal(size=(QUERIES, 6))
    items = rng.normal(size=(ITEMS, 6)) * rng.pareto(2, (ITEMS, 1))
    queries[0], queries[1], queries[7] = 0, 1e-20, 0
    items[::3], items[10] = items[0], 0
    excluded_df, allowed_mask = generate_exclusions(spark, rng)
    matches = inner_product.best_matches(
        *make_dense_tables(spark, queries, items), excluded_df
    )
    assert_rows(
        select_ranking_columns(matches),
        brute_force_search(queries @ items.T, allowed_mask),
    )


def test_cosine_search_with_many_duplicate_items(spark):
    vectors = np.random.default_rng(2).normal(size=(QUERIES + ITEMS, 4))
    vectors[::3] = vectors[0]
    queries, items = np.split(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), [QUERIES]
    )
    matches = cosine.find_top_matches(*make_dense_tables(spark, queries, items))
    assert_rows(
        select_ranking_columns(matches),
        brute_force_search(queries @ items.T, np.ones((QUERIES, ITEMS), bool)),
    )


def test_small_radius_cell_is_pruned_despite_nearby_boundary():
    pivots = {2: np.eye(2)}
    query = pa.array([[0.8, 0.6]])
    min_score = pa.array([0.95])
    for radius, expected_cells in ((np.pi / 4, [0, 1]), (0.1, [0])):
        radii = {2: np.array([np.pi / 4, radius])}
        assert (
            sorted(find_candidate_cells(query, min_score, pivots, radii)[0].as_py())
            == expected_cells
        )


@pytest.mark.parametrize("min_shared", [None, 2])
def test_sparse_search_with_duplicates_common_term_and_exclusions(spark, min_shared):
    rng = np.random.default_rng(3)
    shape = (QUERIES + ITEMS, 25)
    vectors = rng.integers(1, 4, shape) * (rng.random(shape) < 0.12) / 4
    vectors[:, 0] = 0.1
    vectors[::3] = vectors[np.argmax((vectors > 0).sum(axis=1))]
    queries, items = np.split(vectors, [QUERIES])
    excluded_df, allowed_mask = generate_exclusions(spark, rng)
    matches = sparse.best_matches(
        *make_sparse_tables(spark, queries, items), excluded_df, min_shared
    )
    overlap_mask = np.sign(queries) @ np.sign(items).T >= (min_shared or 1)
    assert_rows(
        select_ranking_columns(matches),
        brute_force_search(queries @ items.T, allowed_mask & overlap_mask),
    )
