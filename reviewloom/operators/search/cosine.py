"""Cosine similarity search over dense unit vectors stored in ``weights``.

Items are clustered into cells around pivots. A query probes its nearest cell first, then only cells
that could improve its results, so the pivots affect cost but never correctness. Vectors of different
dimensions never match, so clustering is skipped if the vectors of each dimension fit in one shard.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewloom.functions.buckets import explode_buckets, hash_bucket
from reviewloom.kernels import geometry
from reviewloom.operators.matrices import sum_arrays
from reviewloom.operators.numbering import top_per_group
from reviewloom.operators.search import tiles
from reviewloom.session import run_concurrently
from reviewloom.sources.scratch import materialize

# Maximum total number of item weights to search as a single shard.
MAX_UNSHARDED_WEIGHTS = 2_500_000

# Keep cells large: a query is replicated to every candidate cell, and in high dimensions most qualify.
ITEMS_PER_PIVOT = 65_536

# Approximate limit on the total number of weights across all pivots.
MAX_PIVOT_WEIGHTS = 500_000

# Number of times pivots are moved to their cell centroids, which makes the cells tighter.
KMEANS_ITERATIONS = 2

Pivots = dict[int, np.ndarray]

_CELL_KEYS = ["size", "cell"]


def find_top_matches(queries: DataFrame, items: DataFrame) -> DataFrame:
    """Return the items with the highest cosine similarity to each query."""
    queries = queries.withColumn("floor", F.lit(-math.inf))
    size = F.size("weights").alias("size")
    (query_load, max_depth), (weight_count,) = run_concurrently(
        queries.sparkSession,
        queries.agg(
            F.zeroifnull(F.sum(tiles.load(size))), F.zeroifnull(F.max("depth"))
        ).first,
        items.agg(F.sum(size)).first,
    )
    if not weight_count or weight_count <= MAX_UNSHARDED_WEIGHTS:
        return tiles.search_one_shard(queries, query_load, items, tiles.COSINE_SCORER)

    # Among items with identical vectors, only the first max_depth can appear in the results.
    items = materialize(
        top_per_group(items, ["weights"], ["item"], max_depth).drop("rank"), "items"
    )
    load_by_size = items.groupBy(size).agg(F.sum(tiles.load(size)).alias("load"))
    if load_by_size.filter(F.col("load") > tiles.ITEMS_PER_SHARD).isEmpty():
        probes, item_shards = (df.withColumn("shard", size) for df in (queries, items))
        return tiles.search_shards(
            queries,
            probes,
            items,
            item_shards,
            tiles.COSINE_SCORER,
            query_load=tiles.load(size),
        )

    pivots = _sample_pivots(
        items, max(ITEMS_PER_PIVOT, weight_count // MAX_PIVOT_WEIGHTS)
    )
    for _ in range(KMEANS_ITERATIONS):
        pivots = _recentre_pivots(items, pivots)
    nearest_cell = _nearest_pivot(pivots)["cell"].alias("cell")

    members = items.select("item", size, _nearest_pivot(pivots).alias("home"))
    members = materialize(members.select("item", "size", "home.*"), "cell-members")
    load = tiles.load(F.col("size"))
    cells = members.groupBy(*_CELL_KEYS).agg(
        F.ceil(F.sum(load) / tiles.ITEMS_PER_SHARD).alias("pieces"),
        F.max("angle").alias("radius"),
    )
    cells, bucket_count = materialize(cells, "cells"), F.col("pieces")

    def assign_shards(df: DataFrame, bucket: Column) -> DataFrame:
        bucketed = df.join(cells, _CELL_KEYS).withColumn("piece", bucket)
        return bucketed.withColumn("shard", F.xxhash64(*_CELL_KEYS, "piece"))

    item_shards = assign_shards(members, hash_bucket(bucket_count, "item"))
    first_probes = assign_shards(
        queries.select("query", size, nearest_cell), hash_bucket(bucket_count, "query")
    )
    first_probes = materialize(
        first_probes.select("query", "shard", "size"), "first-visits"
    )
    first_pass = tiles.search_shards(
        queries, first_probes, items, item_shards, tiles.COSINE_SCORER, query_load=load
    )
    first_pass = materialize(first_pass, "first-matches")

    queries = tiles.update_score_thresholds(queries, first_pass)
    candidates = queries.select(
        "query", size, _candidate_cells(pivots, cells).alias("cells")
    )
    probes = assign_shards(
        candidates.withColumn("cell", F.explode("cells")), explode_buckets(bucket_count)
    )
    probes = probes.join(first_probes, ["query", "shard"], "left_anti")
    second_pass = tiles.search_shards(
        queries, probes, items, item_shards, tiles.COSINE_SCORER, query_load=load
    )
    return tiles.merge_matches(first_pass, second_pass)


def _sample_pivots(items: DataFrame, items_per_pivot: int) -> Pivots:
    """Sample item vectors as pivots, at the same rate for every vector size to balance the cells."""
    by_size = defaultdict(list)
    for pivot in sorted(
        items.filter(hash_bucket(items_per_pivot, "item") == 0).collect()
    ):
        by_size[len(pivot.weights)].append(pivot.weights)
    return {size: np.array(vectors) for size, vectors in by_size.items()}


def _recentre_pivots(items: DataFrame, pivots: Pivots) -> Pivots:
    """Move each pivot to its cell's normalized centroid, unless the cell is empty or sums to near zero."""
    members = items.withColumn("size", F.size("weights")).filter(
        F.col("size").isin(list(pivots))
    )
    sums = sum_arrays(
        members.withColumn("cell", _nearest_pivot(pivots)["cell"]),
        _CELL_KEYS,
        "weights",
    )
    updated_pivots = {size: centres.copy() for size, centres in pivots.items()}
    for size, cell, vector_sum in sums.collect():
        if (norm := np.linalg.norm(vector_sum)) > geometry.DISTANCE_TOLERANCE:
            updated_pivots[size][cell] = np.divide(vector_sum, norm)
    return updated_pivots


def _nearest_pivot(pivots: Pivots) -> Column:
    """Return a struct of the ``cell`` nearest to ``weights`` and the ``angle`` to its pivot."""

    @F.arrow_udf("struct<cell: int, angle: double>")
    def nearest_cell_udf(weights: pa.Array) -> pa.Array:
        return geometry.nearest_cells(weights, pivots)

    return nearest_cell_udf("weights")


def _candidate_cells(pivots: Pivots, cells: DataFrame) -> Column:
    """Return the cells that could contain an item meeting the query's score threshold (``floor``)."""
    radii = {size: np.zeros(len(centres)) for size, centres in pivots.items()}
    for row in cells.filter(F.col("size").isin(list(pivots))).collect():
        radii[row.size][row.cell] = row.radius

    @F.arrow_udf("array<int>")
    def candidate_cells_udf(weights: pa.Array, thresholds: pa.Array) -> pa.Array:
        return geometry.find_candidate_cells(weights, thresholds, pivots, radii)

    return candidate_cells_udf("weights", "floor")
