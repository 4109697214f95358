"""Maximum inner product search over dense ``weights`` vectors with widely varying norms.

With ``G`` the Gram matrix of the items, ``q . y <= |G^(1/2) q| * |G^(-1/2) y|``. The second factor,
the item's *whitened norm*, is at most 1, and its squares sum to the number of dimensions regardless
of the item count. Few items therefore have a large whitened norm, and a query can terminate early
once the remaining items cannot change its results.

The first factor is the norm of the query's score vector, which one very popular item can dominate.
After the shortlist is scored for every query, the bound uses ``G`` of the remaining items only.
"""

import math
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewloom.functions.buckets import element_of, hash_bucket
from reviewloom.functions.vectors import BOUND_TOLERANCE, SCORE_DECIMALS
from reviewloom.kernels.geometry import gram_roots, transformed_norms
from reviewloom.operators.joins import semi_join
from reviewloom.operators.matrices import gram_matrix
from reviewloom.operators.search import tiles
from reviewloom.session import run_concurrently
from reviewloom.sources.scratch import ResultCache, materialize, get_or_compute

# Up to these sizes, brute-force scoring is cheaper than pruning.
MAX_UNSHARDED_ITEMS = 50_000
MAX_UNPRUNED_PAIRS = 1_000_000_000

# Every query is first scored against the items with the largest whitened norms and the lowest keys.
SHORTLIST_SIZE = 2_048
LOWEST_KEYS = 64

# Items are bucketed into bands by whitened norm; the upper bound shrinks by this ratio per band.
BANDS = 256
BAND_RATIO = 0.95


class _Ranking(NamedTuple):
    """An item set's ``G^(1/2)``, approximate ranks by descending whitened norm, and band end offsets."""

    stretch: np.ndarray
    places: DataFrame
    band_ends: list[int]


class _SearchIndex(NamedTuple):
    """The ranking of all items, the shortlist taken from it, and the ranking of the remaining items."""

    whole: _Ranking
    shortlist: DataFrame
    rest: _Ranking
    last_low_key: str


def best_matches(
    queries: DataFrame,
    items: DataFrame,
    excluded: DataFrame,
    layouts: ResultCache | None = None,
) -> DataFrame:
    """Return the top-scoring items for each query, omitting the ``excluded`` pairs.

    Calls with the same items can share the ``layouts`` cache to rank the items only once.
    """
    query_count, item_count = run_concurrently(
        queries.sparkSession,
        queries.count,
        lambda: get_or_compute(layouts, "vectors", items.count),
    )
    is_small = (
        item_count <= MAX_UNSHARDED_ITEMS
        and query_count * item_count <= MAX_UNPRUNED_PAIRS
    )
    if item_count <= SHORTLIST_SIZE or is_small:
        queries = queries.withColumn("floor", F.lit(-math.inf))
        return tiles.search_one_shard(
            queries, query_count, items, tiles.DENSE_SCORER, excluded
        )
    return find_pruned_matches(
        queries, items, excluded, SHORTLIST_SIZE, layouts=layouts
    )


def find_pruned_matches(
    queries: DataFrame,
    items: DataFrame,
    excluded: DataFrame,
    shortlist_size: int,
    exact_share: float = 1.0,
    layouts: ResultCache | None = None,
) -> DataFrame:
    """Score each query against a shortlist of high-norm items, then against its remaining candidates.

    If ``exact_share`` is below 1, only that fraction of the result lists is guaranteed to be exact.
    The queries that would need the deepest scans then keep their top matches from the shortlist.
    """
    queries = queries.withColumn("floor", F.lit(-math.inf))
    query_count = queries.count()
    if items.isEmpty():
        return tiles.search_one_shard(
            queries, query_count, items, tiles.DENSE_SCORER, excluded
        )

    index = get_or_compute(
        layouts, ("reach", shortlist_size), lambda: _build_index(items, shortlist_size)
    )
    first_pass = tiles.search_one_shard(
        queries,
        query_count,
        items.join(index.shortlist, "item", "left_semi"),
        tiles.DENSE_SCORER,
        excluded.join(index.shortlist, "item", "left_semi"),
    )
    first_pass = materialize(first_pass, "first-matches")

    scan_depths = _compute_search_depths(queries, first_pass, index, exact_share)
    scan_depths = scan_depths.filter(
        (F.col("distance") > shortlist_size) & (F.col("places") > 0)
    )
    scan_depths = materialize(
        scan_depths.select("query", "floor", "places"), "open-lists"
    )
    if scan_depths.isEmpty():
        return first_pass
    item_shard = _assign_shard(F.col("place") + shortlist_size)
    last_shard = _assign_shard(F.col("places") + shortlist_size - 1)
    # A smaller shortlist adds tiny shards. These are cumulative, so a query probes only one of them.
    default_first_shard = _assign_shard(F.lit(SHORTLIST_SIZE))
    item_shard_ids = F.sequence(item_shard, F.greatest(item_shard, default_first_shard))
    query_shard_ids = F.sequence(F.least(last_shard, default_first_shard), last_shard)
    second_pass = tiles.search_shards(
        queries.drop("floor").join(scan_depths.drop("places"), "query"),
        scan_depths.withColumn("shard", F.explode(query_shard_ids)),
        items,
        index.rest.places.withColumn("shard", F.explode(item_shard_ids)),
        tiles.DENSE_SCORER,
        semi_join(excluded, scan_depths, ["query"]),
    )
    return tiles.merge_matches(first_pass, second_pass)


def _build_index(items: DataFrame, shortlist_size: int) -> _SearchIndex:
    size = len(items.first()["weights"])
    full_ranking = _rank_by_norm(items, size)
    (last_low_key,) = (
        full_ranking.places.orderBy("item")
        .limit(LOWEST_KEYS)
        .agg(F.max("item"))
        .first()
    )
    is_shortlisted = (F.col("place") < shortlist_size) | (F.col("item") <= last_low_key)
    shortlist = materialize(
        full_ranking.places.filter(is_shortlisted).select("item"), "shortlist"
    )
    remaining_ranking = _rank_by_norm(items.join(shortlist, "item", "left_anti"), size)
    return _SearchIndex(full_ranking, shortlist, remaining_ranking, last_low_key)


def _assign_shard(place: Column) -> Column:
    """Map a rank to a shard ID.

    Shards grow fourfold up to the full size, since most queries need only the top-ranked items.
    """
    fill_ratio = (place + 1) / tiles.ITEMS_PER_SHARD
    return F.floor(
        F.when(fill_ratio < 1, F.log2(fill_ratio) / 2).otherwise(fill_ratio - 1)
    ).cast("int")


def _norms(transform: np.ndarray) -> Column:
    @F.arrow_udf("double")
    def transformed_norm_udf(weights: pa.Array) -> pa.Array:
        return transformed_norms(weights, transform)

    return transformed_norm_udf("weights")


def _assign_band(norm: Column) -> Column:
    """Map a whitened norm to its band. Null, zero and negative values map to the last band."""
    band = F.floor(F.log(norm) / math.log(BAND_RATIO))
    return F.greatest(F.least(band, F.lit(BANDS - 1)), F.lit(0)).cast("int")


def _rank_by_norm(items: DataFrame, size: int) -> _Ranking:
    gram_sqrt, gram_inv_sqrt = gram_roots(gram_matrix(items, "weights", size))
    banded = materialize(
        items.select("item", _assign_band(_norms(gram_inv_sqrt)).alias("band")), "reach"
    )
    counts = dict(banded.groupBy("band").count().collect())
    band_sizes = [counts.get(band, 0) for band in range(BANDS)]
    band_ends = list(accumulate(band_sizes))
    band = F.col("band")
    rank = (
        element_of(band_ends, band)
        - 1
        - hash_bucket(element_of(band_sizes, band), "item")
    )
    return _Ranking(gram_sqrt, banded.select("item", rank.alias("place")), band_ends)


def _compute_search_depths(
    queries: DataFrame, first: DataFrame, index: _SearchIndex, exact_share: float
) -> DataFrame:
    """Compute scan depths for the queries that need exact results.

    ``distance`` is the depth in the full ranking and ``places`` the depth among non-shortlisted items.
    """
    full_norm = _norms(index.whole.stretch)
    remaining_norm = _norms(index.rest.stretch)
    query_norms = queries.select(
        "query", "floor", full_norm.alias("whole"), remaining_norm.alias("rest")
    )
    scan_depths = tiles.update_score_thresholds(query_norms, first).select(
        "query",
        "floor",
        F.col("last_item").isNull().alias("short"),
        _required_scan_depth(F.col("whole"), index.whole, index.last_low_key).alias(
            "distance"
        ),
        _required_scan_depth(F.col("rest"), index.rest, index.last_low_key).alias(
            "places"
        ),
    )
    if exact_share < 1:
        scan_depths = materialize(scan_depths, "needs")
        (depth_cutoff,) = scan_depths.agg(
            F.zeroifnull(F.percentile("distance", exact_share))
        ).first()
        scan_depths = scan_depths.filter(
            F.col("short") | (F.col("distance") <= depth_cutoff)
        )
    return scan_depths


def _required_scan_depth(
    query_norm: Column, ranking: _Ranking, last_low_key: str
) -> Column:
    """Return how many top-ranked items could still qualify, given a query's ``floor`` and ``last_item``."""
    threshold = F.col("floor")
    min_item_norm = F.try_divide(threshold - BOUND_TOLERANCE, query_norm)
    # All scores of a near-zero query round to 0, so the lowest keys win the tie-break.
    beats_zeros = (threshold > 0) | (threshold == 0) & (
        F.col("last_item") <= last_low_key
    )
    is_final = (query_norm < 0.4 * 10**-SCORE_DECIMALS) & beats_zeros
    return F.when(is_final, 0).otherwise(
        element_of(ranking.band_ends, _assign_band(min_item_norm))
    )
