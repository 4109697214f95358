"""Tests for shuffling sparse vectors to multiple shards in bundles, using synthetic vectors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from reviewloom.kernels import bundles, holders
from reviewloom.operators.search import tiles
from tests.comparing import assert_rows
from tests.test_search import (
    ITEMS,
    QUERIES,
    brute_force_search,
    select_ranking_columns,
    make_sparse_tables,
)


def test_rows_replicated_across_shards_are_shuffled_in_bundles(spark, monkeypatch):
    rng = np.random.default_rng(5)
    shape = (QUERIES + ITEMS, 30)
    query_matrix, item_matrix = np.split(
        rng.random(shape) * (rng.random(shape) < 0.3), [QUERIES]
    )
    queries, items = (
        df.coalesce(1) for df in make_sparse_tables(spark, query_matrix, item_matrix)
    )
    sharded_queries = queries.withColumn("floor", F.lit(5e-10)).withColumn(
        "shard", F.explode(F.lit([0, 1]))
    )
    items = items.withColumn("shard", F.pmod(F.hash("item"), F.lit(2)))
    shuffled_row_counts = []
    original_repartition = type(items).repartitionById

    def spy_repartition(df, *partitioning):
        shuffled_row_counts.append(df.count())
        return original_repartition(df, *partitioning)

    monkeypatch.setattr(type(items), "repartitionById", spy_repartition)
    matches = tiles.search_shards_streaming(
        sharded_queries, 3, items, 2, lambda batches: holders.best_sparse(batches, 9)
    )
    scores = query_matrix @ item_matrix.T
    assert_rows(
        select_ranking_columns(tiles.merge_matches(matches)),
        brute_force_search(scores, scores > 0),
    )
    assert shuffled_row_counts == [12]


def test_pack_and_unpack_preserve_rows_and_tile_assignments(monkeypatch):
    monkeypatch.setattr(bundles, "ROWS_PER_BUNDLE", 4)
    rows = [
        {
            "query": f"q{i}" if i % 2 else None,
            "item": None if i % 2 else f"i{i}",
            "terms": ["mug", "thé", ""][: i % 4],
            "weights": [1 / 3, 1e-300, i / 7][: i % 4],
            "tile": i % 3,
        }
        for i in range(60)
    ]
    unpacked_rows = []
    for bundle in bundles.pack(iter(pa.Table.from_pylist(rows).to_batches(7))):
        for row in pa.Table.from_batches(bundles.unpack(iter([bundle]))).to_pylist():
            assert (row["query"] is not None) == bundle["asks"][0].as_py()
            unpacked_rows.append(row | {"tile": bundle["tile"][0].as_py()})
    assert sorted(unpacked_rows, key=str) == sorted(rows, key=str)
