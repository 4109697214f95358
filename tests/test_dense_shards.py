"""Tests for query replication and disk usage in factor model search, using synthetic vectors."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from reviewloom import FactorSettings, recommender
from reviewloom.kernels.arrays import from_matrix
from reviewloom.operators.search import inner_product, tiles
from reviewloom.plans import inputs
from reviewloom.session import SHUFFLE_CLEANUP_SETTING
from reviewloom.sources.scratch import materialize
from tests.comparing import assert_rows
from tests.samples import make_df
from tests.test_search import (
    QUERIES,
    brute_force_search,
    make_dense_tables,
    select_ranking_columns,
)


def test_query_replication_is_bounded_when_no_items_can_be_pruned(
    spark, shipped_queries
):
    vectors = np.random.default_rng(1).normal(size=(QUERIES + 30_000, 16))
    queries, items = np.split(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), [QUERIES]
    )
    excluded_df = make_df(spark, [], "query string, item string")
    matches = inner_product.find_pruned_matches(
        *make_dense_tables(spark, queries, items), excluded_df, 2_048
    )
    scores = queries @ items.T
    assert_rows(
        select_ranking_columns(matches), brute_force_search(scores, np.isfinite(scores))
    )
    assert sum(shipped_queries) == 3 * QUERIES


@pytest.mark.parametrize("size", [3, 140])
def test_dense_scorer_handles_ties_near_zero_vectors_thresholds_and_exclusions(size):
    rng = np.random.default_rng(2)
    queries = rng.normal(size=(300, size)) * 10.0 ** rng.integers(-13, 1, (300, 1))
    items = rng.normal(size=(4_000, size)) * rng.pareto(2, (4_000, 1))
    queries[0], items[::3], items[10] = 0, items[0], 0
    depths = rng.choice([1, 5, 12], 300)
    min_scores = rng.choice([-np.inf, 0.0, 1e-3], 300)
    depths[1], excluded_mask = 5_000, rng.random((300, 4_000)) < 0.02
    excluded_mask[2, :-2] = excluded_mask[3] = True
    ids = np.array([f"{i:04}" for i in range(4_000)])
    parts = [
        {
            "query": ids[:300],
            "depth": depths,
            "floor": min_scores,
            "weights": from_matrix(queries),
        },
        {"item": ids, "weights": from_matrix(items)},
        dict(zip(["query", "item"], ids[np.argwhere(excluded_mask).T], strict=True)),
    ]
    actual = tiles.DENSE_SCORER(
        pa.concat_tables(map(pa.table, parts), promote_options="default")
    )
    scores = (queries @ items.T).round(9)
    expected = []
    for query, query_scores in enumerate(scores):
        order = np.argsort(-query_scores, kind="stable")
        top_items = order[
            ~excluded_mask[query, order] & (query_scores[order] >= min_scores[query])
        ][: depths[query]]
        expected += [
            (ids[query], rank, ids[item]) for rank, item in enumerate(top_items, 1)
        ]
    assert (
        sorted((row["query"], row["rank"], row["item"]) for row in actual.to_pylist())
        == expected
    )


def test_materialize_writes_with_shuffle_cleanup_enabled(spark, monkeypatch):
    cleanup_settings = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        cleanup_settings.append(spark.conf.get(SHUFFLE_CLEANUP_SETTING))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    assert materialize(spark.range(9).repartition(2), "numbers").count() == 9
    assert cleanup_settings == ["true"]


def test_training_runs_before_title_search_for_large_inputs(
    spark, odd_dir, monkeypatch
):
    title_recommender = inputs.build_title_recommender(spark, odd_dir)
    trained_at_search = []
    title_recommender.settings = FactorSettings(factors=2, iterations=1)
    assert not title_recommender.index.vectors.isEmpty()

    def fake_search(_, reviews, *__):
        trained_at_search.append("model" in vars(title_recommender))
        return reviews

    monkeypatch.setattr(recommender, "MAX_REVIEWS_SIDE_BY_SIDE", 0)
    monkeypatch.setattr(recommender.title_search, "recommend_by_profile", fake_search)
    title_recommender.shortlists(title_recommender.ratings, 3)
    assert trained_at_search == [True]
