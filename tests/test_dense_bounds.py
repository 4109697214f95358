"""Test which queries require a search beyond the candidate shortlist, on synthetic vectors."""

import numpy as np
import pytest

from reviewloom.operators.search import inner_product
from tests.comparing import assert_rows
from tests.samples import make_df
from tests.test_search import (
    QUERIES,
    brute_force_search,
    make_dense_tables,
    select_ranking_columns,
)


@pytest.mark.parametrize("exact_share", [1.0, 0.95])
def test_dominant_item_does_not_trigger_full_scan(spark, shipped_queries, exact_share):
    rng = np.random.default_rng(1)
    queries = rng.normal(size=(QUERIES, 4))
    items = rng.normal(size=(2_000, 4)) / 1_000
    items[:100] *= 1_000
    items[:, 0], queries[:, 0] = 0, 1e5
    items[0] = 1, 0, 0, 0
    excluded = make_df(spark, [], "query string, item string")
    tables = make_dense_tables(spark, queries, items)
    scores = queries @ items.T
    matches = inner_product.find_pruned_matches(*tables, excluded, 128, exact_share)
    assert_rows(
        select_ranking_columns(matches), brute_force_search(scores, np.isfinite(scores))
    )
    assert sum(shipped_queries) == QUERIES


def test_zero_scores_outside_shortlist_outrank_negative_scores(spark):
    queries = np.ones((QUERIES, 2))
    items = np.zeros((200, 2))
    items[: inner_product.LOWEST_KEYS] = -1
    excluded = make_df(spark, [], "query string, item string")
    matches = inner_product.find_pruned_matches(
        *make_dense_tables(spark, queries, items), excluded, 16
    )
    scores = queries @ items.T
    assert_rows(
        select_ranking_columns(matches), brute_force_search(scores, np.isfinite(scores))
    )


def test_unresolved_query_is_sent_once_per_pass_when_items_fit_one_shard(
    spark, shipped_queries
):
    rng = np.random.default_rng(3)
    queries = rng.normal(size=(QUERIES, 20))
    items = rng.normal(size=(900, 20))
    scores = queries @ items.T
    allowed = scores < np.sort(scores)[:, -3, None]
    pairs = [(f"q{query}", f"i{item:03}") for query, item in np.argwhere(~allowed)]
    excluded = make_df(spark, pairs, "query string, item string")
    matches = inner_product.find_pruned_matches(
        *make_dense_tables(spark, queries, items), excluded, 16
    )
    assert_rows(select_ranking_columns(matches), brute_force_search(scores, allowed))
    assert shipped_queries == [QUERIES, QUERIES]
