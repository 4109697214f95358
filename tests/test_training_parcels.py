"""Tests for message passing between training blocks."""

import numpy as np
import pyarrow as pa

from reviewloom import FactorSettings
from reviewloom.kernels import least_squares
from reviewloom.kernels.arrays import from_matrix
from reviewloom.operators.factors import blocks, training
from reviewloom.plans import inputs
from tests.dense_model import DenseReviews


def test_block_count_fills_every_task_wave():
    review_counts = (0, 50_000, 17_000_000, 19_000_000, 190_000_000)
    assert [blocks.choose_block_count(count, cores=12) for count in review_counts] == [
        1,
        3,
        12,
        24,
        128,
    ]


def test_solved_vector_messages_omit_keys():
    keys = ["user-a", "user-b", "user-c"]
    factors = np.arange(6, dtype=np.float32).reshape(3, 2)
    common_fields = {"block": 0, "home": 0, "confidence": 1.0}
    reviews = [
        {
            **common_fields,
            "key": key,
            "partner": f"p{target}",
            "partner_block": target,
            "partner_home": target,
        }
        for key, target in zip(keys, (1, 0, 1), strict=True)
    ]
    source_block = least_squares.pack_block(pa.Table.from_pylist(reviews))
    vectors = pa.table(
        {"key": keys, "factors": from_matrix(factors), "needed_by": [[1], [0], [1]]}
    )
    messages = least_squares.build_messages(
        vectors, 2, 0.01, source_block, as_solved=True
    )
    assert messages["unnamed"].to_pylist() == [
        factors[1].tobytes(),
        factors[::2].tobytes(),
    ]
    assert b"user-" not in b"".join(messages["vectors"].to_pylist())


def test_iterations_per_job_do_not_change_model(spark, odd_dir, monkeypatch):
    reviews_df = inputs.ratings(spark, odd_dir)
    dense = DenseReviews(reviews_df)
    settings = FactorSettings(factors=4, iterations=4)
    expected_users, expected_products = dense.matrices(
        training.fit(reviews_df, settings).vectors
    )
    limits = {
        "MAX_REVIEWS_PER_BLOCK": 400,
        "MAX_REVIEWS_PER_KEY": 20,
        "POSTED_REVIEWS": 0,
    }
    for name, value in limits.items():
        monkeypatch.setattr(blocks, name, value)
    users, products = dense.matrices(training.fit(reviews_df, settings).vectors)
    np.testing.assert_allclose(
        users @ products.T, expected_users @ expected_products.T, atol=1e-5
    )
