"""Tests for sharding and pruning in sparse search, using synthetic vectors."""

import numpy as np
import pyarrow as pa
import pytest

from reviewloom.kernels import holders, scoring
from reviewloom.operators.search import sparse, tiles
from tests.comparing import assert_rows
from tests.test_search import (
    ITEMS,
    QUERIES,
    brute_force_search,
    select_ranking_columns,
    make_sparse_tables,
)


@pytest.fixture(scope="module")
def vectors() -> list[np.ndarray]:
    """Return query vectors that contain most terms and item vectors that contain only a few."""
    rng = np.random.default_rng(4)
    densities = {(QUERIES, 30): 0.8, (ITEMS, 30): 0.2}
    return [
        rng.random(shape) * (rng.random(shape) < density)
        for shape, density in densities.items()
    ]


def test_long_query_is_shuffled_once_per_shard(spark, monkeypatch, vectors):
    queries, items = vectors
    query_counts, original_stack = [], tiles._stack

    def spy_stack(dfs):
        query_counts.extend(
            df.count() for df in dfs if {"query", "terms"} <= set(df.columns)
        )
        return original_stack(dfs)

    monkeypatch.setattr(sparse, "MAX_UNSHARDED_TERMS", 0)
    monkeypatch.setattr(sparse, "ITEMS_PER_PIECE", 3)
    monkeypatch.setattr(tiles, "_stack", spy_stack)
    matches = sparse.best_matches(*make_sparse_tables(spark, queries, items))
    assert_rows(
        select_ranking_columns(matches),
        brute_force_search(queries @ items.T, queries @ items.T > 0),
    )
    assert sum(query_counts) == QUERIES


@pytest.mark.parametrize("min_shared", [None, 1, 3])
def test_posting_list_pruning_preserves_all_matches(monkeypatch, min_shared):
    monkeypatch.setattr(holders, "QUERY_BYTES", 2_000)
    monkeypatch.setattr(holders, "HOLDERS_PER_STEP", 500)
    rng = np.random.default_rng(6)
    min_score = 0.0 if min_shared else 5e-10

    def make_vector() -> dict:
        terms = np.unique(rng.zipf(1.4, rng.integers(1, 12)))
        return {
            "terms": list(map(str, terms)),
            "weights": rng.integers(1, 4, len(terms)) / 7,
        }

    rows = [
        {
            "query": f"q{query}",
            "item": None,
            "depth": 1 + query % 9,
            "floor": min_score,
            **make_vector(),
        }
        for query in range(200)
    ]
    rows += [{"item": f"i{item}", **make_vector()} for item in range(900)]
    rows += [
        {"query": f"q{q}", "item": f"i{i}"}
        for q, i in rng.integers(0, 950, (20_000, 2))
    ]
    tile = pa.Table.from_pylist(rows)
    ordered_tables = [
        tile.filter(tile["query"].is_null()),
        tile.filter(tile["query"].is_valid()),
    ]
    batches = ordered_tables[0].to_batches(70) + ordered_tables[1].sort_by(
        "query"
    ).to_batches(70)
    matches = pa.Table.from_batches(holders.best_sparse(iter(batches), 9, min_shared))
    sort_keys = [("query", "ascending"), ("rank", "ascending")]
    assert matches.sort_by(sort_keys) == scoring.best_sparse(
        tile, 9, min_shared
    ).sort_by(sort_keys)


def test_slightly_oversized_group_stays_in_one_shard(spark, monkeypatch):
    vector_exprs = "array(concat('t', id)) AS terms", "array(1D) AS weights"
    items = spark.range(3_000).selectExpr("string(id) AS item", *vector_exprs)
    monkeypatch.setattr(sparse, "TERMS_PER_SHARD", 1_000)
    assert sparse._build_index(items, 3_000, 5).shards == [1, 1, 1]


def test_single_term_matches_below_threshold_are_not_scored(monkeypatch):
    scored_counts = []
    original_dot_products = holders._TopKSearch._dot_products

    def spy_dot_products(search, query, candidates):
        scored_counts.append(len(candidates))
        return original_dot_products(search, query, candidates)

    def make_vector(*terms: str) -> dict:
        return {"terms": terms, "weights": [0.5] * len(terms)}

    rows = [
        {
            "item": "a",
            "query": None,
            "depth": None,
            "floor": None,
            **make_vector("mug", "red"),
        }
    ]
    rows += [{"item": f"b{item}", **make_vector("mug", "blue")} for item in range(200)]
    rows += [{"item": f"c{item}", **make_vector("red", "blue")} for item in range(300)]
    rows += [{"query": "q", "depth": 1, "floor": 0.4, **make_vector("mug", "red")}]
    monkeypatch.setattr(holders._TopKSearch, "_dot_products", spy_dot_products)
    (matches,) = holders.best_sparse(iter(pa.Table.from_pylist(rows).to_batches()), 9)
    assert matches["item"].to_pylist() == ["a"] and sum(scored_counts) == 1
