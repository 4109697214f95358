"""Test data movement in full-catalogue searches, on synthetic titles."""

from unittest.mock import Mock

import pytest

from reviewloom.operators import title_search
from reviewloom.operators.search import tiles
from reviewloom.operators.titles import TitleIndex
from tests.comparing import collect_sorted_rows
from tests.samples import make_df


@pytest.fixture(scope="module")
def index(spark) -> TitleIndex:
    titles = [
        ("a", "red mug"),
        ("b", "blue mug"),
        ("c", "red pot"),
        ("d", "red mug"),
        ("e", ""),
    ]
    products = make_df(spark, titles, "product_id string, title string")
    return TitleIndex.fit(products, make_df(spark, [("the",)], "word string"))


def test_catalogue_search_reuses_stored_vectors_and_merges_once(index, monkeypatch):
    requests = index.products.selectExpr("product_id", "2 AS n")
    expected = collect_sorted_rows(title_search.similar_to(index, requests, 2))
    monkeypatch.setattr(title_search.sparse, "MAX_UNSHARDED_TERMS", 0)
    monkeypatch.setattr(
        title_search,
        "materialize",
        materialize_spy := Mock(wraps=title_search.materialize),
    )
    monkeypatch.setattr(
        tiles, "top_per_group", merge_spy := Mock(wraps=tiles.top_per_group)
    )
    assert collect_sorted_rows(title_search.find_similar_products(index, 2)) == expected
    assert (len(expected), materialize_spy.call_count, merge_spy.call_count) == (
        10,
        0,
        1,
    )


def test_approximate_search_shuffles_each_title_vector_once(index, monkeypatch):
    monkeypatch.setattr(
        tiles, "search_tiles", search_spy := Mock(wraps=tiles.search_tiles)
    )
    exact = title_search.find_similar_products(index, 2).filter("similarity_score > 0")
    assert collect_sorted_rows(
        title_search.approx_find_similar_products(index, 2)
    ) == collect_sorted_rows(exact)
    assert (
        sum(df.count() for df in search_spy.call_args.args[0]) == index.vectors.count()
    )
