"""Test row numbering, joins and iterative graph algorithms on skewed keys and long chains."""

import random
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from reviewloom.operators import graph, joins, numbering
from reviewloom.session import run_concurrently
from reviewloom.sources.scratch import materialize
from tests.comparing import assert_rows, collect_sorted_rows
from tests.samples import make_df


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 3,000 rows in which every third row has the key ``hot``."""
    key = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        (F.col("id") % 500).cast("string")
    )
    return materialize(
        spark.range(3_000).select(key, "id").toDF("key", "value"), "rows"
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark, skewed):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = numbering.add_row_numbers(
            skewed, [F.desc("value")], "number", start=10
        )
        numbered_by_key = numbering.add_group_row_numbers(
            skewed, ["key"], ["value"], "position"
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(numbered.inputFiles()) > 1
    assert collect_sorted_rows(numbered, "number", "value") == list(
        enumerate(range(2_999, -1, -1), start=10)
    )
    hot_key_rows = collect_sorted_rows(
        numbered_by_key.filter("key = 'hot'"), "position", "value"
    )
    assert hot_key_rows == list(enumerate(range(0, 3_000, 3), start=1))


@pytest.mark.usefixtures("any_limits")
def test_top_n_rows_are_ranked(skewed):
    top_rows = numbering.top_n_rows(skewed, [F.desc("value")], 8)
    assert collect_sorted_rows(top_rows, "rank", "value") == [
        (rank, 3_000 - rank) for rank in range(1, 9)
    ]


def test_each_row_joins_top_n_rows_for_its_key(spark, skewed):
    numbered = numbering.add_group_row_numbers(skewed, ["key"], ["value"], "position")
    requests = make_df(
        spark, [("hot", 64), ("hot", 65), ("hot", 9_999), ("7", 2)], "key string, n int"
    )
    joined = numbering.join_top_n_by_key(requests, F.col("n"), numbered, ["key"])
    counts = joined.groupBy("n").agg(F.count("*"), F.max("position"))
    assert_rows(counts, [(2, 2, 2), (64, 64, 64), (65, 65, 65), (9_999, 1_000, 1_000)])


def test_salted_join_matches_plain_join_and_spreads_hot_key(skewed, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 100)
    right = skewed.toDF("key", "other")
    joined = joins.salted_join(skewed, right, "key")
    checksum = [F.count("*"), F.bit_xor(F.xxhash64("value", "other"))]
    assert (
        joined.agg(*checksum).first()
        == skewed.join(right, "key").agg(*checksum).first()
    )
    partition_sizes = [
        size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.4 * sum(partition_sizes)


def test_semi_join_broadcasts_small_batch(skewed, capsys):
    joins.semi_join(
        skewed, materialize(skewed.filter("value < 9"), "batch"), ["key"]
    ).explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out


def test_connected_components_handles_long_chains_and_star_graph(spark):
    nodes = [f"n{i}" for i in random.Random(3).sample(range(300), 300)]
    chain_a = nodes[:150]
    chain_b = nodes[150:200]
    star = nodes[200:]
    edges = [
        *zip(chain_a, chain_a[1:]),
        *zip(chain_b, chain_b[1:]),
        *((star[0], n) for n in star),
    ]
    labels = graph.connected_components(make_df(spark, edges, "a string, b string"))
    actual = labels.groupBy("label").agg(F.collect_set("node")).collect()
    expected = {frozenset(chain_a), frozenset(chain_b), frozenset(star)}
    assert {frozenset(members) for _, members in actual} == expected


def test_k_core_removals_cascade(spark):
    core = [
        (f"p{product}", f"u{user}", 5.0) for product in range(2) for user in range(2)
    ]
    tail = [("p1", "u2", 4.0), ("p2", "u2", 4.0), ("p2", "u3", 4.0), ("p3", "u3", 4.0)]
    reviews = make_df(
        spark, core + tail, "product_id string, user_id string, score double"
    )
    assert_rows(
        graph.compute_k_core(reviews, min_reviews=2),
        [(*review, 2, 2) for review in core],
    )


def test_anti_join_excludes_all_of_many_hot_keys_from_self_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 5)
    df = spark.range(40_000).selectExpr("IF(id < 30000, id % 1500, id DIV 2) AS key")
    non_skewed = df.join(joins.busy_keys(df, "key"), "key", "left_anti")
    assert joins.salted_join(non_skewed, non_skewed, "key").count() == 2 * 10_000


def test_concurrent_steps_have_isolated_local_properties(spark):
    barrier = Barrier(2, timeout=60)

    def run_step(value: str) -> str:
        spark.sparkContext.setLocalProperty("step", value)
        barrier.wait()
        return spark.sparkContext.getLocalProperty("step")

    assert run_concurrently(spark, lambda: run_step("a"), lambda: run_step("b")) == [
        "a",
        "b",
    ]
