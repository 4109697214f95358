"""Co-partition queries and items into tiles of bounded size, score them and merge the results."""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reviewloom.functions.buckets import explode_buckets, hash_bucket
from reviewloom.functions.vectors import SCORE_DECIMALS
from reviewloom.kernels import bundles, cells, scoring, screening
from reviewloom.operators.numbering import top_per_group
from reviewloom.session import task_count
from reviewloom.sources.scratch import materialize

Scorer = Callable[[pa.Table], pa.Table]
StreamScorer = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

DENSE_SCORER: Scorer = partial(screening.best_dense, decimals=SCORE_DECIMALS)
COSINE_SCORER: Scorer = partial(cells.best_directions, decimals=SCORE_DECIMALS)
SPARSE_SCORER: Scorer = partial(scoring.best_sparse, decimals=SCORE_DECIMALS)

ITEMS_PER_SHARD = 131_072
MAX_QUERIES_PER_TILE = 20_000
MIN_QUERIES_PER_TILE = 500

# The limits above assume vectors with at most this many weights.
TYPICAL_VECTOR_SIZE = 64


def load(weights: Column) -> Column:
    """Convert a weight count to a tile load, in multiples of ``TYPICAL_VECTOR_SIZE`` rounded up."""
    return F.ceil(weights / TYPICAL_VECTOR_SIZE)


def choose_slice_count(
    queries: DataFrame, min_slices: int, query_count: int, shard_count: int = 1
) -> int:
    """Return the number of query slices per shard: ``min_slices``, or more if cores would be idle."""
    cores = queries.sparkSession.sparkContext.defaultParallelism
    full_wave_slices = (
        math.ceil(max(min_slices, 1) * shard_count / cores) * cores // shard_count
    )
    return max(
        min_slices, min(query_count // MIN_QUERIES_PER_TILE + 1, full_wave_slices)
    )


def search_one_shard(
    queries: DataFrame,
    query_count: int,
    items: DataFrame,
    scorer: Scorer,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Search ``items`` by replicating them to each query slice. The caller must check their size."""
    slice_count = choose_slice_count(
        queries, math.ceil(query_count / MAX_QUERIES_PER_TILE), query_count
    )
    query_slice = hash_bucket(slice_count, "query")
    all_slices = explode_buckets(slice_count)
    parts = [
        queries.withColumn("slice", query_slice),
        items.withColumn("slice", all_slices),
    ]
    if excluded is not None:
        parts.append(excluded.withColumn("slice", query_slice))
    return _score(
        _stack(parts).repartitionById(slice_count, "slice").groupBy("slice"), scorer
    )


def search_shards(
    queries: DataFrame,
    probes: DataFrame,
    items: DataFrame,
    item_shards: DataFrame,
    scorer: Scorer,
    excluded: DataFrame | None = None,
    query_load: Column | int = 1,
) -> DataFrame:
    """Return each query's top matches in every shard it probes; see ``merge_matches``.

    ``probes`` holds (``query``, ``shard``) pairs and ``item_shards`` holds (``item``, ``shard``)
    pairs. The queries of a hot shard are split into slices. Each slice needs a copy of the shard, so
    once every core has one, slices grow to half the shard's size. Shards with no queries are skipped.
    """
    probes = probes.select("query", "shard", F.lit(query_load).alias("load"))
    probes = materialize(probes.distinct(), "visits")
    shards = probes.groupBy("shard").agg(F.sum("load").alias("load"))
    shards = shards.join(item_shards.groupBy("shard").count(), "shard")
    cores = queries.sparkSession.sparkContext.defaultParallelism
    max_slices = F.greatest(2 * F.col("load") / F.col("count"), F.lit(cores))
    slice_count = F.ceil(F.least(F.col("load") / MAX_QUERIES_PER_TILE, max_slices))
    shards = materialize(shards.select("shard", slice_count.alias("slices")), "shards")
    probes = probes.join(shards, "shard").withColumn(
        "slice", hash_bucket(F.col("slices"), "query")
    )
    item_shards = item_shards.select("item", "shard").join(shards, "shard").distinct()
    parts = [
        probes.join(queries, "query"),
        item_shards.join(items, "item").withColumn(
            "slice", explode_buckets(F.col("slices"))
        ),
    ]
    if excluded is not None:
        parts.append(
            excluded.join(item_shards, "item").join(
                probes, ["query", "shard", "slices"]
            )
        )
    return search_tiles(
        [part.drop("slices", "load") for part in parts], ["shard", "slice"], scorer
    )


def search_shards_streaming(
    probes: DataFrame,
    slice_count: int,
    items: DataFrame,
    shard_count: int,
    scorer: StreamScorer,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Match queries and items by ``shard``, an ID below ``shard_count``; see ``merge_matches``.

    A task reads a shard's items and then streams a slice of its ``probes``, each with its excluded
    pairs, so it never holds the whole slice in memory. Without exclusions the queries need no
    ordering, so when they are replicated across shards, rows are shuffled in compressed bundles.
    """
    use_bundles = excluded is None and shard_count > 1

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return scorer(bundles.unpack(batches) if use_bundles else batches)

    query_slice = hash_bucket(slice_count, "query")
    parts = [
        probes.withColumn("slice", query_slice),
        items.withColumn("slice", explode_buckets(slice_count)),
    ]
    if excluded is not None:
        parts.append(
            excluded.join(items.select("item", "shard"), "item").withColumn(
                "slice", query_slice
            )
        )
    tile_id = F.col("shard") * slice_count + F.col("slice")
    tile_rows = _stack(parts).withColumn("tile", tile_id).drop("shard", "slice")
    if use_bundles:
        tile_rows = tile_rows.mapInArrow(
            bundles.pack, from_arrow_schema(bundles.SCHEMA)
        )
    tile_rows = tile_rows.repartitionById(shard_count * slice_count, "tile")
    tile_rows = tile_rows.sortWithinPartitions("asks" if use_bundles else "query")
    return tile_rows.mapInArrow(
        score_partition, from_arrow_schema(scoring.MATCH_SCHEMA)
    )


def empty_matches(items: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the match schema."""
    return items.sparkSession.createDataFrame(scoring.MATCH_SCHEMA.empty_table())


def search_tiles(
    parts: Sequence[DataFrame], keys: Sequence[str], scorer: Scorer
) -> DataFrame:
    """Score the queries and items in ``parts``, grouped by ``keys``. Group sizes must be bounded."""
    tile_rows = _stack(parts)
    return _score(
        tile_rows.repartition(task_count(tile_rows.sparkSession), *keys).groupBy(*keys),
        scorer,
    )


def merge_matches(*matches: DataFrame) -> DataFrame:
    """Merge partial results into one ranked list per query. Duplicate pairs keep their highest score."""
    pairs = _stack(matches).repartition("query").groupBy("query", "depth", "item")
    deduplicated = pairs.agg(F.max("score").alias("score"))
    return top_per_group(
        deduplicated, ["query"], [F.desc("score"), "item"], F.col("depth")
    )


def update_score_thresholds(queries: DataFrame, matches: DataFrame) -> DataFrame:
    """Raise ``floor`` to the last score in each full result list, and add that match as ``last_item``."""
    last_matches = matches.where("rank = depth").select(
        "query", "score", F.col("item").alias("last_item")
    )
    updated = queries.join(last_matches, "query", "left").withColumn(
        "floor", F.greatest("floor", "score")
    )
    return updated.drop("score")


def _stack(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)


def _score(tiles: GroupedData, scorer: Scorer) -> DataFrame:
    def score_tile(tile: pa.Table) -> pa.Table:
        return scorer(tile)

    return tiles.applyInArrow(score_tile, from_arrow_schema(scoring.MATCH_SCHEMA))
