"""Tests for training with hot keys or large review volumes."""

import numpy as np
import pytest

from reviewloom import FactorSettings
from reviewloom.operators.factors import blocks, training
from reviewloom.plans import inputs
from tests.dense_model import DenseReviews


@pytest.fixture(scope="module")
def reviews(spark, odd_dir):
    return inputs.ratings(spark, odd_dir)


def test_hot_key_message_passing_matches_join_based_training(reviews, monkeypatch):
    dense = DenseReviews(reviews)
    settings = FactorSettings(factors=4, iterations=2)
    monkeypatch.setattr(blocks, "MAX_REVIEWS_PER_BLOCK", 400)
    monkeypatch.setattr(blocks, "MAX_REVIEWS_PER_KEY", 20)
    with monkeypatch.context() as no_joins_patch:
        no_joins_patch.delattr(blocks.ReviewBlocks, "_refit_hot_keys")
        users, products = dense.matrices(training.fit(reviews, settings).vectors)
    monkeypatch.setattr(blocks, "MAX_POSTING_BLOCKS", 0)
    join_users, join_products = dense.matrices(training.fit(reviews, settings).vectors)
    np.testing.assert_allclose(
        join_users @ join_products.T, users @ products.T, atol=1e-5
    )


def test_review_count_limits_iterations_per_job(reviews, monkeypatch):
    monkeypatch.setattr(blocks, "POSTED_REVIEWS", 2 * reviews.count())
    assert blocks.ReviewBlocks(reviews).iterations_per_job == 2
