"""Search over sparse vectors with positive weights, stored as ``terms`` and ``weights`` arrays.

Items are partitioned into a few large shards. Each task builds an inverted index of one shard and
streams a slice of the queries through it, pruning postings that cannot enter the results (see
``kernels.holders``). A query is thus shuffled once per shard, regardless of how many terms it has
or how frequent they are.
"""

import math
from functools import partial
from itertools import accumulate, batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewloom.functions.buckets import element_of, explode_buckets, hash_bucket
from reviewloom.functions.vectors import SCORE_DECIMALS, fingerprint
from reviewloom.kernels import holders
from reviewloom.operators.numbering import add_group_row_numbers
from reviewloom.operators.search import tiles
from reviewloom.session import run_concurrently
from reviewloom.sources.scratch import (
    ResultCache,
    materialize,
    materialize_with_count,
    get_or_compute,
)

# Up to these sizes, brute-force scoring is cheaper than pruning.
MAX_UNSHARDED_TERMS = 1_500_000
MAX_UNPRUNED_PAIRS = 1_000_000_000

# Target total term counts for the items and for the queries of one task.
TERMS_PER_SHARD = 3_000_000
TERMS_PER_SLICE = 4_000_000

# A group may overflow by this fraction of a shard, since each extra shard adds work for every query.
SHARD_HEADROOM = 0.25

# Replicated queries stay on disk until their job ends, which limits the number of shards per job.
TERMS_PER_JOB = 60_000_000

# Wide queries are scored against every item, in tiles with about this many terms on each side.
TERMS_PER_WIDE_TILE = 500_000

# Extra duplicates of a vector are searched in chunks of this size.
ITEMS_PER_PIECE = 256


class _SearchIndex(NamedTuple):
    """Indexed ``items`` with their ``shard``, and numbered ``copies`` of heavily duplicated vectors.

    Vectors are hashed into groups by their highest-weighted term; ``shards`` holds the shard count
    of each group.
    """

    items: DataFrame
    shards: list[int]
    copies: DataFrame | None


def best_matches(
    queries: DataFrame,
    items: DataFrame,
    excluded: DataFrame | None = None,
    min_shared: int | None = None,
    decimals: int = SCORE_DECIMALS,
    layouts: ResultCache | None = None,
) -> DataFrame:
    """Return the top-scoring items for each query, omitting the ``excluded`` pairs.

    A match needs ``min_shared`` terms in common if that is set, or else a rounded score above 0.
    Queries may set a higher score threshold in a ``floor`` column. Calls with the same items can
    share the ``layouts`` cache to count and shard the items only once.
    """
    partial_matches = find_partial_matches(
        queries, items, excluded, min_shared, decimals, layouts
    )
    return tiles.merge_matches(*partial_matches)


def find_partial_matches(
    queries: DataFrame,
    items: DataFrame,
    excluded: DataFrame | None = None,
    min_shared: int | None = None,
    decimals: int = SCORE_DECIMALS,
    layouts: ResultCache | None = None,
) -> list[DataFrame]:
    """Return the unmerged results of ``best_matches``, for callers that do their own merge."""
    scorer = partial(tiles.SPARSE_SCORER, min_shared=min_shared, decimals=decimals)
    score_step = 10**-decimals
    if "floor" not in queries.columns:
        queries = queries.withColumn(
            "floor", F.lit(0.0 if min_shared else score_step / 2)
        )
    size_aggs = F.count("*"), F.zeroifnull(F.sum(F.size("terms")))
    (query_count, query_term_count, max_depth), (item_count, item_term_count) = (
        run_concurrently(
            queries.sparkSession,
            queries.agg(*size_aggs, F.zeroifnull(F.max("depth"))).first,
            lambda: get_or_compute(layouts, "terms", items.agg(*size_aggs).first),
        )
    )
    if (
        item_term_count <= MAX_UNSHARDED_TERMS
        and query_count * item_count <= MAX_UNPRUNED_PAIRS
    ):
        return [tiles.search_one_shard(queries, query_count, items, scorer, excluded)]

    # Round up to the next power of 8 so a cached index can be reused across a range of depths.
    max_copies = 8 ** math.ceil(max_depth.bit_length() / 3) if layouts else max_depth
    index = get_or_compute(
        layouts,
        ("shards", max_copies),
        lambda: _build_index(items, item_term_count, max_copies),
    )
    shard_count = sum(index.shards)

    def search(probes: DataFrame, query_fraction: float) -> DataFrame:
        min_slices = math.ceil(query_fraction * query_term_count / TERMS_PER_SLICE)
        slice_count = tiles.choose_slice_count(
            queries, min_slices, math.ceil(query_fraction * query_count), shard_count
        )
        stream_scorer = partial(
            holders.best_sparse, min_shared=min_shared, decimals=decimals
        )
        return tiles.search_shards_streaming(
            probes, slice_count, index.items, shard_count, stream_scorer, excluded
        )

    # Probe the shard the query's own vector would hash to first, to get an initial score threshold.
    primary_shard = _home(index.shards, "query")
    results = [search(queries.withColumn("shard", primary_shard), 1 / shard_count)]
    if shard_count > 1:
        results = [materialize(results[0], "first-matches")]
        pending = (
            tiles.update_score_thresholds(queries, results[0])
            .drop("last_item")
            .withColumn("home", primary_shard)
        )
        offset_batches = list(
            batched(
                range(1, shard_count), max(1, TERMS_PER_JOB // max(query_term_count, 1))
            )
        )
        if len(offset_batches) > 1:
            pending = materialize(pending, "visitors")
        for offsets in offset_batches:
            probes = pending.withColumn("step", F.explode(F.lit(list(offsets))))
            probes = probes.withColumn(
                "shard", (F.col("home") + F.col("step")) % shard_count
            )
            batch_matches = search(
                probes.drop("home", "step"), len(offsets) / shard_count
            )
            results.append(materialize(batch_matches, "further-matches"))
    if excluded is not None and index.copies is not None:
        probes, item_shards = _route_extra_duplicates(
            index.copies, max_copies, excluded
        )
        results.append(
            tiles.search_shards(queries, probes, items, item_shards, scorer, excluded)
        )
    return results


def find_wide_query_matches(
    weighted_terms: DataFrame, depth: int, items: DataFrame, excluded: DataFrame
) -> DataFrame:
    """Return the top matches for queries too large for one row, given as (key, term, weight) rows.

    Each shard receives only the terms it contains, so no partial query is larger than a shard.
    """
    query_terms, query_term_count = materialize_with_count(
        weighted_terms.toDF("query", "term", "weight"), "wide"
    )
    if not query_term_count:
        return tiles.empty_matches(items)
    (item_term_count,) = items.agg(F.zeroifnull(F.sum(F.size("terms")))).first()
    shard_count = max(1, math.ceil(item_term_count / TERMS_PER_WIDE_TILE))
    slice_count = math.ceil(query_term_count / TERMS_PER_WIDE_TILE)
    item_shard = hash_bucket(shard_count, "item")
    query_slice = hash_bucket(slice_count, "query")

    shard_terms = (
        entries(items, "item").select("term", item_shard.alias("shard")).distinct()
    )
    query_parts = query_terms.join(shard_terms, "term").select(
        F.struct("query", "shard"), "term", "weight"
    )
    query_columns = {
        "depth": F.lit(depth),
        "floor": F.lit(10**-SCORE_DECIMALS / 2),
        "slice": query_slice,
    }
    tile_inputs = [
        collect_sparse_vectors(query_parts, "part")
        .select("part.*", "terms", "weights")
        .withColumns(query_columns),
        items.withColumn("shard", item_shard).withColumn(
            "slice", explode_buckets(slice_count)
        ),
        excluded.withColumns({"shard": item_shard, "slice": query_slice}),
    ]
    return tiles.merge_matches(
        tiles.search_tiles(tile_inputs, ["shard", "slice"], tiles.SPARSE_SCORER)
    )


def collect_sparse_vectors(weighted_terms: DataFrame, key: str) -> DataFrame:
    """Aggregate (key, term, weight) rows into sparse vectors. The caller must bound the rows per key."""
    sorted_entries = F.sort_array(F.collect_list(F.struct("term", "weight")))
    grouped = weighted_terms.toDF(key, "term", "weight").groupBy(key)
    return grouped.agg(
        sorted_entries["term"].alias("terms"), sorted_entries["weight"].alias("weights")
    )


def entries(vectors: DataFrame, key: str) -> DataFrame:
    """Explode sparse vectors into one row per ``term`` and ``weight``."""
    return vectors.select(
        key, F.inline(F.arrays_zip("terms", "weights")).alias("term", "weight")
    )


def document_frequencies(items: DataFrame) -> DataFrame:
    """Count the items that contain each term."""
    terms = items.select(F.explode("terms").alias("term"))
    return materialize(
        terms.groupBy("term").agg(F.count("*").alias("frequency")), "frequencies"
    )


def ordered_terms(vectors: DataFrame, key: str, frequencies: DataFrame) -> DataFrame:
    """Return one row per vector and term in ``frequencies``, with suffix norms in rarest-first order.

    ``rest_norm`` is the norm of the subsequent, more frequent terms; ``tail`` includes the term itself.
    """
    common_first = Window.partitionBy(key).orderBy(F.desc("frequency"), "term")
    suffix_window = common_first.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.col("weight")
    return (
        entries(vectors, key)
        .join(frequencies, "term")
        .select(
            key,
            "term",
            "weight",
            F.zeroifnull(F.sqrt(F.sum(weight * weight).over(suffix_window))).alias(
                "rest_norm"
            ),
        )
        .withColumn("tail", F.hypot("weight", "rest_norm"))
    )


def _build_index(items: DataFrame, term_count: int, max_copies: int) -> _SearchIndex:
    """Shard the items, keeping the first ``max_copies`` per vector, as later duplicates rank too low."""
    fingerprints = items.select(
        "item", fingerprint("terms", "weights").alias("vector_id")
    )
    frequent_vectors = (
        fingerprints.groupBy("vector_id").count().filter(F.col("count") > max_copies)
    )
    frequent_vectors, frequent_count = materialize_with_count(
        frequent_vectors, "crowded-vectors"
    )
    copies = None
    if frequent_count:
        copies = materialize(
            fingerprints.join(frequent_vectors, "vector_id", "left_semi"), "copies"
        )
        copies = add_group_row_numbers(copies, ["vector_id"], ["item"], "copy")
        extra_copies = materialize(
            copies.filter(F.col("copy") > max_copies).select("item"), "surplus"
        )
        items = materialize(
            items.join(extra_copies, "item", "left_anti"), "leading-items"
        )
        (term_count,) = items.agg(F.zeroifnull(F.sum(F.size("terms")))).first()

    shard_counts = [1] * max(1, math.ceil(term_count / TERMS_PER_SHARD))
    for group, size in (
        items.groupBy(_assign_group(len(shard_counts)))
        .agg(F.sum(F.size("terms")))
        .collect()
    ):
        shard_counts[group] = max(1, math.ceil(size / TERMS_PER_SHARD - SHARD_HEADROOM))
    return _SearchIndex(
        items.withColumn("shard", _home(shard_counts, "item")), shard_counts, copies
    )


def _assign_group(group_count: int) -> Column:
    top_term = F.expr(
        "get(terms, int(array_position(weights, array_max(weights))) - 1)"
    )
    return hash_bucket(group_count, top_term)


def _home(shard_counts: list[int], key: str) -> Column:
    """Assign a vector to one of its group's shards by hashing ``key``."""
    group = _assign_group(len(shard_counts))
    group_ends = list(accumulate(shard_counts))
    return (
        element_of(group_ends, group)
        - 1
        - hash_bucket(element_of(shard_counts, group), key)
    ).cast("int")


def _route_extra_duplicates(
    copies: DataFrame, max_copies: int, excluded: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return query and item shard assignments that replace each excluded item with an extra duplicate."""
    extra_copies = copies.filter(F.col("copy") > max_copies)
    chunk_id = F.floor((F.col("copy") - max_copies - 1) / ITEMS_PER_PIECE).cast("int")
    query_chunks = (
        excluded.join(copies.select("item", "vector_id"), "item")
        .groupBy("query", "vector_id")
        .count()
        .withColumn("piece", explode_buckets(F.ceil(F.col("count") / ITEMS_PER_PIECE)))
    )
    shard = F.xxhash64("vector_id", "piece").alias("shard")
    return query_chunks.select("query", shard), extra_copies.withColumn(
        "piece", chunk_id
    ).select("item", shard)
