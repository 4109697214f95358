"""Tests comparing job output on small synthetic datasets with hand-calculated results."""

from math import log2, sqrt
from pathlib import Path

import pytest

from reviewloom.plans import collaborative, reporting, similarity
from tests.comparing import assert_rows
from tests.samples import KITCHEN_REVIEWS, START_TIME, make_raw_reviews, write_tables

# Each user's scores for products a to e; 0 means no review.
SCORES = {
    "ann": (1, 2, 3, 0, 0),
    "bob": (2, 3, 4, 5, 0),
    "cid": (1, 3, 2, 2, 4),
    "dee": (3, 2, 1, 0, 5),
    "eve": (4, 4, 4, 0, 0),
    "fay": (1, 5, 0, 0, 0),
}

# Every term appears in three titles, so the TF-IDF weights depend only on term frequency.
TITLES = {
    "a": ("red red red mug", 5),
    "b": ("red red mug mug red", 4),
    "c": ("mug mug mug red red", 3),
    "d": ("oak desk", 2),
    "e": ("Desk, oak", 1),
    "f": ("oak oak oak oak desk", 5),
    "g": ("?", 5),
}
AB = 11 / sqrt(10 * 13)
BC = 12 / 13
DF = 5 / sqrt(2 * 17)


def make_requests(*keys: str | None) -> list[tuple]:
    return [(seq, START_TIME, key, None) for seq, key in enumerate(keys)]


def make_feed(*reviews: tuple) -> list[tuple]:
    return [
        (seq, START_TIME, product, "Mug", "1", user, "0/0", str(score), 1)
        for seq, (product, user, score) in enumerate(reviews)
    ]


def write_input_tables(
    path: Path, reviews: list[tuple], **extra_tables: list[tuple]
) -> str:
    return write_tables(
        path,
        {
            "reviews": make_raw_reviews(reviews),
            "stop_words": [("the",)],
            **extra_tables,
        },
    )


@pytest.fixture
def rated(tmp_path) -> str:
    reviews = [
        (product, "Mug", 1, user, score)
        for user, scores in SCORES.items()
        for product, score in zip("abcde", scores)
        if score
    ]
    return write_input_tables(
        tmp_path, reviews, user_requests=make_requests("ann", "ann", "eve", "fay", None)
    )


@pytest.fixture
def titled(tmp_path) -> str:
    reviews = [
        (product, title, 1, f"u{product}", score)
        for product, (title, score) in TITLES.items()
    ]
    reviews += [("d", "", 1, "ua", 5), ("d", "", 1, "ug", 2)]
    return write_input_tables(
        tmp_path, reviews, user_requests=make_requests("ua", "nobody")
    )


def test_similar_users(spark, rated):
    # Correlation with ann on a, b and c: bob 1, cid 0.5, dee -1, eve undefined (zero variance).
    expected = [("ann", 1, "bob", 3, 1.0), ("ann", 2, "cid", 3, 0.5)]
    assert_rows(collaborative.similar_users(spark, rated), expected)


def test_neighbour_recommendations(spark, rated):
    expected = [
        ("ann", 1, "d", 2, 1.0 * 5 / 5 + 0.5 * 2 / 5),
        ("ann", 2, "e", 1, 0.5 * 4 / 5),
    ]
    assert_rows(collaborative.neighbour_recommend(spark, rated), expected)


def test_co_reviewed_products(spark, rated):
    # The squared L2 norms of a to e are 32, 67, 46, 29 and 41. Only one user reviewed both d and e.
    assert_rows(
        collaborative.co_reviewed_products(spark, rated).filter(
            "product_id IN ('d', 'e')"
        ),
        [
            ("d", 1, "c", 2, 24 / sqrt(29 * 46)),
            ("d", 2, "b", 2, 21 / sqrt(29 * 67)),
            ("d", 3, "a", 2, 12 / sqrt(29 * 32)),
            ("e", 1, "a", 2, 19 / sqrt(41 * 32)),
            ("e", 2, "b", 2, 22 / sqrt(41 * 67)),
            ("e", 3, "c", 2, 13 / sqrt(41 * 46)),
        ],
    )


def test_close_title_pairs(spark, titled):
    expected = [("a", "b", AB, False), ("b", "c", BC, False), ("d", "e", 1.0, False)]
    assert_rows(similarity.close_title_pairs(spark, titled), expected)


def test_variant_grouping_is_transitive(spark, titled):
    assert_rows(
        similarity.product_variant_groups(spark, titled),
        [
            *((product, "a", 3, 3, 4.0) for product in "abc"),
            *((product, "d", 2, 4, 2.5) for product in "de"),
            *((product, product, 1, 1, 5.0) for product in "fg"),
        ],
    )


def test_distinct_similar_products_returns_most_reviewed_variant_of_other_groups(
    spark, titled
):
    expected = [("d", 1, "f", DF), ("e", 1, "f", DF), ("f", 1, "d", DF)]
    assert_rows(similarity.distinct_similar_products(spark, titled), expected)


def test_title_recommendations(spark, titled):
    # The profile is the sum of the orthogonal unit vectors for a and d, so its L2 norm is sqrt(2).
    cosines = {"e": 1.0, "b": AB, "f": DF, "c": 9 / sqrt(10 * 13)}
    expected = [
        ("ua", rank, product, cosines[product] / sqrt(2))
        for rank, product in enumerate(cosines, start=1)
    ]
    assert_rows(similarity.title_recommend_for_users(spark, titled), expected)


def test_fallbacks_are_evaluated_by_rank_of_held_out_product(spark, tmp_path):
    # For u1, p4 ranks first by title, third by correlation and fourth among the top-rated.
    holdout_reviews = make_feed(("p4", "u1", 1), ("p9", "u1", 5), ("p4", "newcomer", 5))
    assert_rows(
        collaborative.evaluate_fallbacks(
            spark,
            write_input_tables(tmp_path, KITCHEN_REVIEWS, review_feed=holdout_reviews),
        ),
        [
            (method, 1, 1, 0.2, 1.0, 1 / log2(rank + 1))
            for method, rank in {"title": 1, "correlation": 3, "top_rated": 4}.items()
        ],
    )


def test_trusted_ratings_apply_vote_weights_and_bayesian_smoothing(spark, tmp_path):
    reviews = [("a", "u", "2/2", 5), ("a", "v", "0/2", 1), ("b", "u", "nonsense", 1)]
    rows = [
        (i, p, "Mug", "1", u, votes, str(s), 1)
        for i, (p, u, votes, s) in enumerate(reviews)
    ]
    # The weights are 1.5, 0.5 and 1, so the global weighted mean is 3.
    assert_rows(
        reporting.trusted_ratings(spark, write_tables(tmp_path, {"reviews": rows})),
        [("a", 2, 3.0, 2.0, (8 + 5 * 3) / 7), ("b", 1, 1.0, 1.0, (1 + 5 * 3) / 6)],
    )


def test_rating_shifts(spark, tmp_path):
    reviews = [
        (p, "Mug", 1, f"u{i}", s)
        for p, s in zip("abcd", (1, 5, 1, 5))
        for i in range(8)
    ]
    feed = make_feed(
        *((p, f"v{i}", s) for p, s in zip("abcx", (5, 2, 3, 3)) for i in range(8))
    )
    # The scores have a standard deviation of 2, so eight reviews per period give a standard error of 1.
    assert_rows(
        reporting.rating_shifts(
            spark, write_input_tables(tmp_path, reviews, review_feed=feed)
        ),
        [
            ("a", 8, 1.0, 8, 5.0, 4.0, "better"),
            ("b", 8, 5.0, 8, 2.0, -3.0, "worse"),
            ("c", 8, 1.0, 8, 3.0, 2.0, "steady"),
        ],
    )
