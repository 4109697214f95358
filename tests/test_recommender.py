"""Tests for request routing and fallbacks, using a catalogue small enough to verify by hand."""

import pytest

from reviewloom import FactorSettings, Recommender
from reviewloom.operators import hybrid
from reviewloom.operators.factors import training
from reviewloom.plans import reporting
from reviewloom.sources.tables import SCHEMAS
from tests.comparing import assert_rows, collect_sorted_rows
from tests.samples import KITCHEN_REVIEWS, make_df, make_raw_reviews

USER_RESULT_COLUMNS = ["rank", "product_id", "recommendation_score", "source"]
PRODUCT_RESULT_COLUMNS = ["rank", "product_id", "similarity_score", "source"]


def make_recommender(spark, rows: list[tuple]) -> Recommender:
    raw_df = make_df(spark, make_raw_reviews(rows), SCHEMAS["reviews"])
    return Recommender.from_raw(
        raw_df, settings=FactorSettings(factors=2, iterations=5)
    )


def user_requests(spark, rows: list[tuple]):
    return make_df(spark, rows, "request_id bigint, user_id string, n_results int")


@pytest.fixture(scope="module")
def kitchen(spark) -> Recommender:
    return make_recommender(spark, KITCHEN_REVIEWS)


def test_user_requests_route_to_als_backfill_or_top_rated(spark, kitchen):
    requests = [
        (1, "u2", None),
        (1, "u2", None),
        (2, "nobody", 2),
        (3, None, 2),
        (4, "u1", 0),
    ]
    result_df = kitchen.answer_users(user_requests(spark, requests))

    # ALS returns the three unreviewed products. Of the two top-rated backfills, p3 is a duplicate.
    known_user_rows = result_df.filter("request_id = 1").orderBy("rank").collect()
    sources = {row.product_id: row.source for row in known_user_rows}
    assert sources == {"p1": "als", "p2": "als", "p3": "als", "p7": "backfill"}
    assert [row.rank for row in known_user_rows] == [1, 2, 3, 4]
    scores = [row.recommendation_score for row in known_user_rows]
    assert scores == sorted(scores, reverse=True) and 0.5 in scores

    top_rated = [(1, "p3", None, "top_rated"), (2, "p7", None, "top_rated")]
    assert_rows(
        result_df.filter("request_id > 1").select(USER_RESULT_COLUMNS), 2 * top_rated
    )


def test_model_recovers_held_out_products_for_two_user_clusters(spark):
    def make_product_id(user: int, offset: int) -> str:
        return f"p{user // 20}{(user + offset) % 10}"

    training_rows = [
        (make_product_id(user, offset), "Mug", 1, f"u{user}", 5)
        for user in range(40)
        for offset in range(7)
    ]
    requests_df = user_requests(spark, [(user, f"u{user}", 3) for user in range(40)])
    result_df = make_recommender(spark, training_rows).answer_users(requests_df)
    held_out = [
        (user, make_product_id(user, offset))
        for user in range(40)
        for offset in (7, 8, 9)
    ]
    assert_rows(result_df.select("request_id", "product_id"), held_out)


def test_training_failure_is_logged_and_falls_back_to_correlation(
    spark, monkeypatch, caplog
):
    def failing_fit(*_):
        raise MemoryError("made up for this test")

    monkeypatch.setattr(training, "fit", failing_fit)
    result_df = make_recommender(spark, KITCHEN_REVIEWS).for_user("u1", 4)
    scores = {"p6": 1.0, "p5": 0.0, "p4": -1.0, "p7": None}
    expected = [
        (rank, *score, "correlation") for rank, score in enumerate(scores.items(), 1)
    ]
    assert_rows(result_df.select(USER_RESULT_COLUMNS), expected)
    assert "Training failed" in caplog.text


def test_falls_back_to_top_rated_when_user_reviewed_all_products(spark):
    recommender = make_recommender(spark, KITCHEN_REVIEWS[:3])
    result_df = recommender.answer_users_without_model(
        user_requests(spark, [(1, "u1", 1)])
    )
    assert_rows(result_df.select(USER_RESULT_COLUMNS), [(1, "p3", None, "top_rated")])


def test_similar_titles_rank_first_and_unrelated_titles_backfill(kitchen):
    expected = [
        (1, "p2", 1.0, "title"),
        (2, "p3", 0.422175, "title"),
        (3, "p4", 0.0, "title"),
    ]
    assert_rows(
        kitchen.similar_to("p1", 3).select(PRODUCT_RESULT_COLUMNS),
        expected,
        tolerance=1e-6,
    )


def test_similar_to_casts_id_to_string_and_falls_back_without_title_terms(spark):
    recommender = make_recommender(
        spark, [("7", "the", 1, "u1", 2), ("8", None, 1, "u1", 5)]
    )
    result_df = recommender.similar_to(7, 1).select(
        "query_product_id", *PRODUCT_RESULT_COLUMNS
    )
    assert_rows(result_df, [("7", 1, "8", None, "top_rated")])


def test_top_rated_ranks_product_with_single_perfect_review_first(kitchen):
    assert collect_sorted_rows(kitchen.top_rated(), "rank", "product_id", "title") == [
        (1, "p3", "Blue Mug"),
        (2, "p7", "A"),
        (3, "p5", "Steel Pan"),
        (4, "p4", "Blue Plate"),
        (5, "p6", ""),
    ]


def test_report_reads_each_raw_review_once(spark, store):
    raw_df = make_df(spark, make_raw_reviews(KITCHEN_REVIEWS), SCHEMAS["reviews"])
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    reporting.write_report(
        store, Recommender.from_raw(raw_df.mapInArrow(count_rows, raw_df.schema))
    )
    assert rows_read.value == len(KITCHEN_REVIEWS)


def test_blend_favours_source_agreement_and_high_ratings(spark, kitchen):
    schema = "user_id string, rank int, product_id string"
    model_recs_df = make_df(
        spark, [("u", 1, "p1"), ("u", 2, "p5"), ("u", 3, "p4")], schema
    )
    title_recs_df = make_df(spark, [("u", 1, "p3"), ("u", 2, "p4")], schema)
    users_df = make_df(
        spark, [("u",), ("u",), ("newcomer",), (None,)], "user_id string"
    )
    settings = hybrid.BlendSettings(
        title_weight=1.0, rating_weight=0.1, rank_offset=1, prior_reviews=0
    )
    blended_df = hybrid.blend_recommendations(
        users_df, model_recs_df, title_recs_df, kitchen.products, settings, n=2
    )
    assert_rows(
        blended_df.select("user_id", *USER_RESULT_COLUMNS[:3]),
        [
            ("u", 1, "p3", 1 / 2),
            ("u", 2, "p4", (1 / 4 + 1 / 3) * 3 / 5),
            ("newcomer", 1, "p3", 0.1 / 2),
            ("newcomer", 2, "p5", 0.1 / 3 * 4 / 5),
        ],
    )
