"""Tests for the message overhead of stored vectors, using synthetic reviews with one hot user."""

import pytest
from pyspark.sql import functions as F

from reviewloom.operators.factors import blocks
from tests.samples import make_df


@pytest.fixture
def reviews(spark):
    rows = [(f"u{i % 20}", f"product-{i}", 3.0) for i in range(60)]
    rows += [("all", f"product-{i}", 5.0) for i in range(60)]
    return make_df(spark, rows, "user_id string, product_id string, score double")


def collect_user_messages(reviews_df) -> list:
    review_blocks = blocks.ReviewBlocks(reviews_df)
    factors = F.lit([1.0, 2.0]).cast("array<float>")
    products_df = (
        review_blocks.routes("product").withColumn("factors", factors).coalesce(1)
    )
    return review_blocks._sent("user", products_df, 0.01).collect()


def test_stored_vector_messages_omit_keys(reviews, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_REVIEWS_PER_KEY", 20)
    (message,) = collect_user_messages(reviews)
    assert b"product-" not in message.vectors and len(message.unnamed) == 60 * 2 * 4


def test_small_arrow_batches_are_combined_into_one_message(spark, reviews):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    assert len(collect_user_messages(session.createDataFrame(reviews.toArrow()))) == 1
