"""Tests for factor model training and inference against a dense-matrix reference implementation."""

from dataclasses import replace
from itertools import islice, pairwise

import numpy as np
import pytest

from reviewloom import FactorSettings, Store
from reviewloom.operators.factors import blocks, recommend, training
from reviewloom.operators.factors.model import DEFAULT_SETTINGS, FactorModel
from reviewloom.plans import inputs
from tests.comparing import assert_rows, collect_sorted_rows
from tests.dense_model import DenseReviews, top_n_recommendations, solve_factors

FAST_SETTINGS = FactorSettings(factors=6, iterations=3)


@pytest.fixture(scope="module")
def reviews(spark, odd_dir):
    return inputs.build_recommender(spark, odd_dir).ratings


@pytest.fixture(scope="module")
def dense(reviews) -> DenseReviews:
    return DenseReviews(reviews)


@pytest.fixture(scope="module")
def model(reviews) -> FactorModel:
    return training.fit(reviews)


def test_retrained_and_reloaded_model_gives_same_scores(
    spark, model, reviews, dense, store
):
    training.fit(reviews.repartition(3)).save(store)
    loaded_model = FactorModel.load(Store(spark, store.location))
    users, products = dense.matrices(model.vectors)
    loaded_users, loaded_products = dense.matrices(loaded_model.vectors)
    assert loaded_model.settings == DEFAULT_SETTINGS
    np.testing.assert_allclose(
        loaded_users @ loaded_products.T, users @ products.T, atol=1e-4
    )


@pytest.mark.usefixtures("any_limits")
def test_als_iteration_solves_user_and_product_factors_exactly(model, reviews, dense):
    settings = replace(model.settings, iterations=1, regularisation=0.05)
    products = solve_factors(dense.confidence.T, dense.matrices(model.vectors)[0], 0.05)
    users = solve_factors(dense.confidence, products, 0.05)
    refitted_df = training.fit(reviews, settings, start=model).vectors
    for actual, expected in zip(
        dense.matrices(refitted_df), (users, products), strict=True
    ):
        np.testing.assert_allclose(actual, expected, atol=1e-5)
    assert collect_sorted_rows(refitted_df.drop("factors")) == collect_sorted_rows(
        model.vectors.drop("factors")
    )


@pytest.mark.parametrize(
    "limits",
    [
        {"MAX_REVIEWS_PER_BLOCK": 150},
        {"MAX_REVIEWS_PER_BLOCK": 250, "MAX_POSTING_BLOCKS": 0},
        {"MAX_REVIEWS_PER_BLOCK": 400, "MAX_REVIEWS_PER_KEY": 20},
    ],
    ids=["more blocks", "too many blocks to post", "hot keys"],
)
def test_size_limits_do_not_change_the_model(reviews, dense, monkeypatch, limits):
    users, products = dense.matrices(training.fit(reviews, FAST_SETTINGS).vectors)
    for name, value in limits.items():
        monkeypatch.setattr(blocks, name, value)
    refitted_users, refitted_products = dense.matrices(
        training.fit(reviews, FAST_SETTINGS).vectors
    )
    np.testing.assert_allclose(
        refitted_users @ refitted_products.T, users @ products.T, atol=1e-5
    )


def test_fit_stepwise_matches_fit(spark, model, reviews, dense, store):
    losses = list(training.fit_stepwise(reviews, store))
    users, products = dense.matrices(model.vectors)
    stepwise_users, stepwise_products = dense.matrices(FactorModel.load(store).vectors)
    np.testing.assert_allclose(
        stepwise_users @ stepwise_products.T, users @ products.T, atol=1e-4
    )
    assert losses[-1] == pytest.approx(dense.loss(users, products, 0.01))


def test_interrupted_training_resumes_with_same_losses(
    spark, reviews, dense, store, tmp_path
):
    expected_losses = list(
        training.fit_stepwise(
            reviews, Store(spark, str(tmp_path / "whole")), FAST_SETTINGS
        )
    )
    assert all(
        earlier > later
        for earlier, later in pairwise([dense.zero_loss, *expected_losses])
    )

    assert (
        len(list(islice(training.fit_stepwise(reviews, store, FAST_SETTINGS), 2))) == 2
    )
    reopened_store = Store(spark, store.location)
    assert list(
        training.fit_stepwise(reviews, reopened_store, FAST_SETTINGS)
    ) == pytest.approx(expected_losses)
    assert reopened_store.version == FAST_SETTINGS.iterations
    saved_factors = dense.matrices(FactorModel.load(reopened_store).vectors)
    assert dense.loss(*saved_factors, FAST_SETTINGS.regularisation) == pytest.approx(
        expected_losses[-1]
    )


def test_training_restarts_when_reviews_change(reviews, store):
    settings = replace(FAST_SETTINGS, iterations=1)
    (first_loss,) = training.fit_stepwise(reviews, store, settings)
    (second_loss,) = training.fit_stepwise(reviews.filter("score > 2"), store, settings)
    assert second_loss < first_loss


def test_recommends_top_unreviewed_products(model, reviews, dense):
    users, products = dense.matrices(model.vectors)
    expected = top_n_recommendations(
        users @ products.T, dense.reviewed, dense.users, dense.products, 5
    )
    assert_rows(recommend.recommend_for_all_users(model, reviews), expected)


@pytest.mark.usefixtures("tight_limits")
def test_approximate_recommendations_are_full_length_and_mostly_exact(
    model, reviews, dense
):
    users, products = dense.matrices(model.vectors)
    scores = users @ products.T
    exact_rows = top_n_recommendations(
        scores, dense.reviewed, dense.users, dense.products, 5
    )
    approx_rows = collect_sorted_rows(
        recommend.approx_recommend_for_all_users(
            model, reviews, shortlist_size=8, exact_share=0.8
        )
    )
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    assert (
        np.mean(
            [
                approx[:3] == exact[:3]
                for approx, exact in zip(approx_rows, exact_rows, strict=True)
            ]
        )
        >= 0.8
    )
    for user, _, product, score in approx_rows:
        pair = dense.users.index(user), dense.products.index(product)
        assert (
            score == pytest.approx(scores[pair], abs=1e-8) and not dense.reviewed[pair]
        )


def test_zero_vector_has_zero_cosine_similarity(spark):
    factors = {"a": [1.0, 0.0], "b": [0.0, 0.0], "c": [-2.0, 0.0]}
    rows = [("product", key, vector) for key, vector in factors.items()]
    vectors_df = spark.createDataFrame(
        rows, "kind string, entity_id string, factors array<float>"
    )
    nearest_df = recommend.find_similar_products(
        FactorModel(vectors_df, FactorSettings(factors=2)), n=1
    )
    assert_rows(
        nearest_df, [("a", 1, "b", 0.0), ("b", 1, "a", 0.0), ("c", 1, "b", 0.0)]
    )
