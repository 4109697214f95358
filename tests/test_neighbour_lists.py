"""Tests for the number of candidate pairs the neighbour jobs process, using synthetic reviews."""

import random
from itertools import product

import pytest

from reviewloom.operators import joins, lists, neighbours
from reviewloom.plans import inputs
from reviewloom.plans.collaborative_sql import (
    NEIGHBOUR_RECOMMENDATIONS_SQL,
    SIMILAR_USERS_SQL,
)
from reviewloom.sources.scratch import materialize
from tests.comparing import assert_matches_sql, assert_rows
from tests.samples import make_df, write_tables

REVIEW_SCHEMA = "user_id string, product_id string, score double"


def test_candidates_are_limited_to_top_neighbour_products(spark, monkeypatch):
    rows = [("me", "p00", 5.0), *(("other", f"p{i:02}", 5.0) for i in range(90))]
    similar_users = [("me", "other", 1.0)]
    similar_users = make_df(
        spark, similar_users, "user_id string, neighbour_id string, correlation double"
    )
    candidate_counts = []
    original_exclude_seen = lists.exclude_seen

    def spy_exclude_seen(candidates, reviews):
        candidate_counts.append(candidates.count())
        return original_exclude_seen(candidates, reviews)

    monkeypatch.setattr(lists, "exclude_seen", spy_exclude_seen)
    result_df = neighbours.recommend_from_neighbours(
        make_df(spark, rows, REVIEW_SCHEMA), similar_users
    )
    assert_rows(
        result_df, [("me", rank, f"p{rank:02}", 1, 1.0) for rank in range(1, 6)]
    )
    assert candidate_counts == [5]


def test_only_top_bestseller_rating_patterns_are_paired(spark, monkeypatch):
    patterns = enumerate(product([1.0, 2.0, 3.0, 4.0, 5.0], repeat=3))
    rows = [
        (f"u{user:03}", f"p{i}", ratings[i])
        for user, ratings in patterns
        for i in range(3)
    ]
    reviews = make_df(spark, rows, REVIEW_SCHEMA)
    pair_dfs = []
    find_pairs = neighbours._bestseller_twins

    def spy_find_pairs(*args):
        pair_dfs.append(find_pairs(*args))
        return pair_dfs[-1]

    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 50)
    monkeypatch.setattr(neighbours, "_bestseller_twins", spy_find_pairs)
    result_df = neighbours.find_similar_users(
        reviews, reviews.filter("user_id = 'u007'"), n=2
    )
    assert_rows(result_df, [("u007", 1, "u014", 3, 1.0), ("u007", 2, "u038", 3, 1.0)])
    assert pair_dfs[0].count() == 2


@pytest.mark.usefixtures("tight_limits")
def test_results_match_sql_with_skewed_products_and_users(spark, tmp_path, monkeypatch):
    rng, rows = random.Random(1), []
    for seq, (user, item) in enumerate(product(range(120), range(90))):
        if rng.random() < 12 / ((user + 1) * (item + 1)) ** 0.7:
            score = str(rng.choice([1, 2, 3.5, 5, 5]))
            rows.append((seq, f"p{item}", "Mug", "1", f"u{user}", "0/0", score, seq))
    data_dir = write_tables(tmp_path, {"reviews": rows})
    monkeypatch.setattr(neighbours, "MEETINGS_PER_TASK", 150)
    monkeypatch.setattr(neighbours, "REVIEWS_AT_LOWEST_BAR", 100)
    reviews = inputs.ratings(spark, data_dir)
    similar_users = materialize(
        neighbours.find_similar_users(reviews, reviews), "similar"
    )
    recommendations = neighbours.recommend_from_neighbours(reviews, similar_users)
    for result_df, sql in (
        (similar_users, SIMILAR_USERS_SQL),
        (recommendations, NEIGHBOUR_RECOMMENDATIONS_SQL),
    ):
        assert_matches_sql(
            result_df, sql.replace("FROM user_requests", "FROM reviews"), data_dir
        )
