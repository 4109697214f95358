"""Tests for key partitioning in training, using disjoint synthetic communities and one hot user."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewloom import FactorSettings
from reviewloom.operators.factors import blocks, training
from reviewloom.operators.factors.model import FactorModel
from reviewloom.operators.ids import KINDS
from reviewloom.sources.scratch import materialize
from tests.dense_model import DenseReviews
from tests.samples import make_df


def materialize_reviews(spark, pairs: list[tuple]):
    rows = [(*pair, 1.0 + i % 5) for i, pair in enumerate(pairs)]
    reviews_df = make_df(spark, rows, "user_id string, product_id string, score double")
    return materialize(reviews_df, "reviews")


@pytest.fixture
def circles(spark):
    review_indices = np.argwhere(np.random.default_rng(1).random((24, 12, 8)) < 0.7)
    pairs = [
        (f"u{community}-{user}", f"p{community}-{product}")
        for community, user, product in review_indices
    ]
    pairs += [
        ("all", f"p{community}-{product}")
        for community in range(25)
        for product in range(4)
    ]
    return materialize_reviews(spark, pairs)


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(blocks, "MAX_REVIEWS_PER_BLOCK", 450)
    monkeypatch.setattr(blocks, "MAX_REVIEWS_PER_KEY", 90)
    monkeypatch.setattr(blocks, "MIN_COMMUNITY_REVIEWS", 0)


def test_community_partitioning_reduces_vector_replication(circles):
    hash_blocks, community_blocks = (
        blocks.ReviewBlocks(circles, iterations) for iterations in (1, 15)
    )
    for kind in KINDS:
        avg_replicas = F.avg(F.size("needed_by"))
        assert community_blocks.routes(kind).agg(avg_replicas).first()[0] < 1.3
        assert hash_blocks.routes(kind).agg(avg_replicas).first()[0] > 3


def test_large_community_is_balanced_across_all_blocks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_REVIEWS_PER_KEY", 800)
    pairs = [(f"u{user}", f"p{product}") for user in range(800) for product in range(2)]
    users_by_block = (
        blocks.ReviewBlocks(materialize_reviews(spark, pairs), 15)
        .routes("user")
        .groupBy("home")
    )
    block_sizes = dict(users_by_block.count().collect())
    assert sorted(block_sizes) == [0, 1, 2, 3] and max(block_sizes.values()) <= 240


def test_community_partitioning_does_not_change_model(circles, store, monkeypatch):
    dense = DenseReviews(circles)
    settings = FactorSettings(factors=4, iterations=4)
    list(training.fit_stepwise(circles, store, settings))
    models = training.fit(circles, settings), FactorModel.load(store)
    monkeypatch.setattr(blocks, "MIN_COMMUNITY_ITERATIONS", settings.iterations + 1)
    expected_users, expected_products = dense.matrices(
        training.fit(circles, settings).vectors
    )
    for users, products in (dense.matrices(model.vectors) for model in models):
        np.testing.assert_allclose(
            users @ products.T, expected_users @ expected_products.T, atol=1e-5
        )
