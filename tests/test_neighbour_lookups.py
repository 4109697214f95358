"""Tests for co-rated bestseller lookups, using synthetic data where one user reviewed them all."""

from pyspark.sql import functions as F

from reviewloom.operators import joins, neighbours
from tests.comparing import assert_rows
from tests.samples import make_df


def test_heavy_user_bestsellers_are_not_exploded_for_each_pair(spark, monkeypatch):
    rows = [("all", f"p{product}", 1.0 + product % 2) for product in range(40)]
    for user in range(60):
        first_product = 2 * (user % 20)
        user_id = f"u{user:02}"
        rows += [
            (user_id, f"p{first_product}", 1.0),
            (user_id, f"p{first_product + 1}", 2.0),
        ]
        rows += [(user_id, f"rare{user}", 5.0), ("all", f"rare{user}", 5.0)]
    reviews = make_df(spark, rows, "user_id string, product_id string, score double")
    probe_dfs, original_join = [], type(reviews).join

    def spy_join(left, right, on=None, how=None):
        if isinstance(on, list) and on[1:] == ["product_id"]:
            probe_dfs.append(left)
        return original_join(left, right, on, how)

    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 3)
    monkeypatch.setattr(type(reviews), "join", spy_join)
    result_df = neighbours.find_similar_users(
        reviews, reviews.filter(F.col("user_id") == "all")
    )
    assert_rows(
        result_df, [("all", user + 1, f"u{user:02}", 3, 1.0) for user in range(10)]
    )
    assert probe_dfs[-1].count() == 60 * 2
