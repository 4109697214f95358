"""Tests for how many query replicas a search keeps on disk at once, using synthetic vectors."""

import numpy as np

from reviewloom.operators.search import cosine, sparse
from tests.comparing import assert_rows
from tests.test_search import (
    ITEMS,
    QUERIES,
    brute_force_search,
    make_dense_tables,
    select_ranking_columns,
    make_sparse_tables,
)


def test_query_is_shuffled_once_when_same_length_vectors_fit_one_shard(
    spark, monkeypatch, shipped_queries
):
    vectors = np.random.default_rng(1).normal(size=(QUERIES + 12_000, 12))
    queries, items = np.split(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), [QUERIES]
    )
    monkeypatch.setattr(cosine, "MAX_UNSHARDED_WEIGHTS", 0)
    matches = cosine.find_top_matches(*make_dense_tables(spark, queries, items))
    scores = queries @ items.T
    assert_rows(
        select_ranking_columns(matches), brute_force_search(scores, np.isfinite(scores))
    )
    assert sum(shipped_queries) == QUERIES


def test_large_query_set_searches_one_shard_per_job(
    spark, monkeypatch, shipped_queries
):
    rng = np.random.default_rng(2)
    shape = (QUERIES + ITEMS, 30)
    queries, items = np.split(rng.random(shape) * (rng.random(shape) < 0.3), [QUERIES])
    limits = {"MAX_UNSHARDED_TERMS": 0, "TERMS_PER_SHARD": 500, "TERMS_PER_JOB": 500}
    for name, value in limits.items():
        monkeypatch.setattr(sparse, name, value)
    matches = sparse.best_matches(*make_sparse_tables(spark, queries, items))
    assert_rows(
        select_ranking_columns(matches),
        brute_force_search(queries @ items.T, queries @ items.T > 0),
    )
    assert len(shipped_queries) > 2 and set(shipped_queries) == {QUERIES}
