"""User-based collaborative filtering: find similar users and recommend from their ratings."""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from reviewloom.functions.buckets import hash_bucket, signature_bit
from reviewloom.functions.vectors import rounded_score
from reviewloom.kernels.meetings import top_candidate_products, co_rating_moments
from reviewloom.operators import lists
from reviewloom.operators.cleaning import MAX_SCORE, PAIR_KEYS, confidence
from reviewloom.operators.joins import busy_keys, semi_join, salted_join
from reviewloom.operators.numbering import (
    join_top_n_by_key,
    add_row_numbers,
    add_group_row_numbers,
    top_per_group,
)
from reviewloom.operators.search import sparse
from reviewloom.session import run_concurrently, task_count
from reviewloom.sources.scratch import materialize, materialize_with_metrics

NEIGHBOURS_PER_USER = 10
MIN_SHARED_PRODUCTS = 3
SUPPORT_DECIMALS = 6

# Target number of co-ratings (two users rating one product) that a task aggregates in memory.
MEETINGS_PER_TASK = 500_000

# Co-ratings packed in arrays are fast to aggregate, so a task processes several slices that size.
SLICES_PER_TASK = 8

# Above this review count, the hot-key threshold for bestsellers and very active users scales with
# its square root. This keeps hot keys few, while any other key's reviews still fit in one row.
REVIEWS_AT_LOWEST_BAR = 250_000

_USER_PAIR_COLUMNS = ["user_id", "neighbour_id"]

# A user pair, plus a flag for whether the first user has reviewed ``fewer`` bestsellers.
_FLAGGED_PAIR_COLUMNS = [*_USER_PAIR_COLUMNS, "fewer"]
_FEWER_BESTSELLERS_EXPR = "bestsellers < neighbour_bestsellers AS fewer"

# Statistics needed to correlate two users over their shared products. Each maps to its aggregate
# function and its per-product expression.
_MOMENT_AGGREGATES = {
    "shared_products": ("sum", "1"),
    "x": ("sum", "score"),
    "y": ("sum", "neighbour_score"),
    "xx": ("sum", "score * score"),
    "yy": ("sum", "neighbour_score * neighbour_score"),
    "xy": ("sum", "score * neighbour_score"),
    "min_x": ("min", "score"),
    "max_x": ("max", "score"),
    "min_y": ("min", "neighbour_score"),
    "max_y": ("max", "neighbour_score"),
}


def find_similar_users(
    reviews: DataFrame,
    users: DataFrame,
    n: int = NEIGHBOURS_PER_USER,
    min_shared: int = MIN_SHARED_PRODUCTS,
) -> DataFrame:
    """Return the top ``n`` neighbours of each of ``users`` by correlation on shared products.

    Users are paired on long-tail (non-bestseller) products, and their shared bestsellers are looked
    up afterwards. Pairs that share only bestsellers come from ``_bestseller_twins``, which avoids
    a quadratic self-join of each bestseller's reviewers.
    """
    reviews, profiles = _filter_comparable_users(
        reviews, users, _find_hot_keys(reviews, "product_id"), min_shared
    )
    popular = reviews.filter("degree IS NOT NULL")
    long_tail = reviews.filter("degree IS NULL")
    tail_moments = materialize(
        _candidate_pair_moments(long_tail, profiles, min_shared), "met-users"
    )
    bestseller_pairs = _bestseller_twins(
        popular.filter(F.col("bestsellers") >= min_shared), tail_moments, n, min_shared
    )
    pairs = (
        tail_moments.select(_FLAGGED_PAIR_COLUMNS).union(bestseller_pairs).distinct()
    )
    scored = (
        _aggregate_moments(tail_moments.drop("fewer").union(_looked_up(pairs, popular)))
        .filter(F.col("shared_products") >= min_shared)
        .withColumn("correlation", _pearson_correlation())
        .filter("correlation > 0")
    )
    order = [F.desc("correlation"), F.desc("shared_products"), "neighbour_id"]
    ranked = top_per_group(scored, ["user_id"], order, n)
    return ranked.select(
        "user_id", "rank", "neighbour_id", "shared_products", "correlation"
    )


def recommend_from_neighbours(
    reviews: DataFrame, neighbours: DataFrame, n: int = lists.LIST_LENGTH
) -> DataFrame:
    """Return each user's top ``n`` unreviewed products by correlation-weighted neighbour scores.

    All products of regular neighbours are candidates, pruned to those that can reach the top ``n``.
    Very active users are neighbours of many users, so their scores are only looked up. For products
    that no regular neighbour contributes, a search supplies the top ``n``.
    """
    ratings = reviews.select(
        F.col("user_id").alias("neighbour_id"), "product_id", "score"
    )
    neighbours, active_users = run_concurrently(
        reviews.sparkSession,
        lambda: materialize(
            neighbours.select(*_USER_PAIR_COLUMNS, "correlation"), "neighbours"
        ),
        lambda: _find_hot_keys(ratings, "neighbour_id"),
    )
    active_neighbours, active_ratings = (
        df.join(active_users, "neighbour_id", "left_semi")
        for df in (neighbours, ratings)
    )
    support = (F.col("correlation") * F.col("score") / MAX_SCORE).alias("support")
    regular_candidates, active_candidates = run_concurrently(
        reviews.sparkSession,
        lambda: materialize(
            _top_neighbour_candidates(neighbours, ratings, active_users, n), "offers"
        ),
        lambda: materialize(
            _top_from_active_neighbours(active_neighbours, active_ratings, reviews, n),
            "found",
        ),
    )
    candidates = (
        regular_candidates.unionByName(active_candidates, allowMissingColumns=True)
        .groupBy(*PAIR_KEYS)
        .agg(
            F.zeroifnull(F.sum("offers")).alias("offers"),
            F.sum("offered").alias("offered"),
        )
    )
    # Sums of rounded correlations can fall on a rounding tie, so remove floating-point noise first.
    total_support = F.round(
        F.zeroifnull(F.max("offered")) + F.zeroifnull(F.sum(support)), 12
    )
    scored = (
        lists.exclude_seen(candidates, reviews)
        .join(active_neighbours, "user_id", "left")
        .join(active_ratings, ["neighbour_id", "product_id"], "left")
        .groupBy(*PAIR_KEYS)
        .agg(
            (F.max("offers") + F.count(support)).alias("neighbours"),
            F.round(total_support, SUPPORT_DECIMALS).alias("recommendation_score"),
        )
    )
    ranked = lists.top_n_per_user(scored, n)
    return ranked.select(
        "user_id", "rank", "product_id", "neighbours", "recommendation_score"
    )


def _find_hot_keys(reviews: DataFrame, key: str) -> DataFrame:
    return busy_keys(
        reviews, key, max(1, math.sqrt(reviews.count() / REVIEWS_AT_LOWEST_BAR))
    )


def _filter_comparable_users(
    reviews: DataFrame, users: DataFrame, bestsellers: DataFrame, min_shared: int
) -> tuple[DataFrame, DataFrame]:
    """Return the reviews and profiles of users with enough reviews and non-constant scores.

    A profile holds the user's ``reviewer`` index, the count of ``bestsellers`` reviewed, their
    ``signature`` bitmask, and ``asks``, which flags the query ``users``. Each review is enriched
    with its user's profile and, for bestsellers, the product's ``degree``.
    """
    enriched = reviews.select(*PAIR_KEYS, "score").join(
        bestsellers, "product_id", "left"
    )
    has_variance = F.min("score") < F.max("score")
    bit = F.when(F.col("degree").isNotNull(), signature_bit("product_id")).otherwise(0)
    profiles = enriched.groupBy("user_id").agg(
        F.count("degree").alias("bestsellers"),
        F.bit_or(bit).alias("signature"),
        ((F.count("*") >= min_shared) & has_variance).alias("comparable"),
    )
    query_users = users.select("user_id").distinct().withColumn("asks", F.lit(True))
    comparable = (
        profiles.filter("comparable")
        .drop("comparable")
        .join(query_users, "user_id", "left")
    )
    comparable = materialize(comparable.fillna(False), "comparable-users")
    profiles = add_row_numbers(comparable, ["user_id"], "reviewer")
    return (
        materialize(enriched.join(profiles, "user_id"), "comparable-reviews"),
        profiles,
    )


def _candidate_pair_moments(
    long_tail: DataFrame, profiles: DataFrame, min_shared: int
) -> DataFrame:
    """Compute ``long_tail`` moments for pairs that could reach ``min_shared`` products overall.

    Each query user is joined to arrays of their products' reviewers. Co-ratings are shuffled as
    individual rows only for users who have too many for one task.
    """
    fields = {"reviewers": "reviewer", "scores": "score", "signatures": "signature"}
    product_reviewers = materialize(
        long_tail.groupBy("product_id").agg(*_collect_sorted_arrays(fields)),
        "audiences",
    )
    query_reviews = long_tail.filter("asks").select(
        *PAIR_KEYS, "score", "bestsellers", "signature"
    )
    reviewer_counts = product_reviewers.select(
        "product_id", F.size("reviewers").alias("load")
    )
    user_loads = (
        query_reviews.join(reviewer_counts, "product_id")
        .groupBy("user_id")
        .agg(F.sum("load").alias("load"))
    )
    load = F.col("load")
    fits_in_task = load <= MEETINGS_PER_TASK
    user_loads, totals = materialize_with_metrics(
        user_loads,
        "loads",
        light=F.sum(F.when(fits_in_task, load)),
        heavy=F.sum(F.when(~fits_in_task, load)),
    )

    def compute_moments(rows: pa.Table) -> pa.Table:
        return co_rating_moments(rows, min_shared)

    heavy_users = materialize(user_loads.filter(~fits_in_task), "heavy-askers")
    light_reviews = query_reviews.join(heavy_users, "user_id", "left_anti").join(
        product_reviewers, "product_id"
    )
    moment_fields = ", ".join(
        f"{name} double" for name in _MOMENT_AGGREGATES if name != "shared_products"
    )
    schema = f"user_id string, reviewer bigint, shared_products bigint, {moment_fields}"
    neighbour_columns = (
        "user_id AS neighbour_id",
        "bestsellers AS neighbour_bestsellers",
    )
    moments = (
        _group_by_user_partition(light_reviews.drop("product_id"), totals["light"] or 0)
        .applyInArrow(compute_moments, f"{schema}, bestsellers bigint")
        .join(profiles.selectExpr("reviewer", *neighbour_columns), "reviewer")
        .selectExpr(*_USER_PAIR_COLUMNS, _FEWER_BESTSELLERS_EXPR, *_MOMENT_AGGREGATES)
    )
    if totals["heavy"]:
        co_ratings = _join_co_ratings(
            query_reviews.join(heavy_users, "user_id", "left_semi"), long_tail
        )
        moments = moments.unionByName(
            _aggregate_co_ratings(co_ratings, totals["heavy"], min_shared)
        )
    return moments.filter("user_id != neighbour_id")


def _aggregate_co_ratings(
    co_ratings: DataFrame, num_co_ratings: int, min_shared: int
) -> DataFrame:
    max_overlap = "least(bestsellers, neighbour_bestsellers) AS possible"
    pairs = co_ratings.selectExpr(
        *_USER_PAIR_COLUMNS,
        "score",
        "neighbour_score",
        max_overlap,
        _FEWER_BESTSELLERS_EXPR,
    )
    # Pairs rarely repeat within a task, so map-side aggregation would only widen the shuffled rows.
    pairs = _select_moments(
        pairs.repartition(
            _estimate_task_count(pairs, num_co_ratings), *_USER_PAIR_COLUMNS
        ),
        "possible",
        "fewer",
    )
    pairs = _aggregate_moments(pairs, "possible", "fewer")
    return pairs.filter(
        F.col("shared_products") + F.col("possible") >= min_shared
    ).drop("possible")


def _top_neighbour_candidates(
    neighbours: DataFrame, ratings: DataFrame, active_users: DataFrame, n: int
) -> DataFrame:
    """Return the products rated by regular neighbours that could reach a user's top ``n``.

    ``offers`` counts those neighbours and ``offered`` is their total support.
    """
    active_users = add_row_numbers(
        active_users, [F.desc("degree"), "neighbour_id"], "reviewer", start=1
    )
    ratings = ratings.join(active_users.drop("degree"), "neighbour_id", "left")
    active_rating = F.when(F.col("reviewer").isNotNull(), F.struct("reviewer", "score"))
    active_ratings = F.sort_array(F.collect_list(active_rating)).alias("fans")
    products = ratings.groupBy("product_id").agg(active_ratings)
    products = products.selectExpr(
        "product_id",
        "zeroifnull(get(fans, 0).reviewer) AS lead",
        "zeroifnull(get(fans, 0).score) AS lead_score",
        "zeroifnull(array_max(slice(fans.score, 2, size(fans)))) AS other_score",
    )
    products = add_row_numbers(
        materialize(products, "liked-products"), ["product_id"], "product"
    )

    self_pairs = neighbours.selectExpr("user_id", "user_id AS neighbour_id").distinct()
    pairs = neighbours.unionByName(self_pairs, allowMissingColumns=True)
    regular_ratings = semi_join(
        ratings.filter("reviewer IS NULL"), pairs, ["neighbour_id"]
    )
    fields = ("product", "score", "lead", "lead_score", "other_score")
    histories = regular_ratings.join(products, "product_id").groupBy("neighbour_id")
    histories = histories.agg(
        F.count("*").alias("load"),
        *_collect_sorted_arrays({f"{x}s": x for x in fields}),
    )
    rows = pairs.join(materialize(histories, "shelves"), "neighbour_id")
    (total_load,) = rows.agg(F.zeroifnull(F.sum("load"))).first()
    rows = rows.unionByName(
        pairs.join(active_users, "neighbour_id"), allowMissingColumns=True
    )

    def select_candidates(rows: pa.Table) -> pa.Table:
        return top_candidate_products(rows, n, MAX_SCORE, SUPPORT_DECIMALS)

    return (
        _group_by_user_partition(
            rows.drop("neighbour_id", "load", "degree").fillna(0, "reviewer"),
            total_load,
        )
        .applyInArrow(
            select_candidates,
            "user_id string, product bigint, offers bigint, offered double",
        )
        .join(products, "product")
        .select(*PAIR_KEYS, "offers", "offered")
    )


def _collect_sorted_arrays(fields: dict[str, str]) -> list[Column]:
    """Build aggregates that collect each field into a named array, sorted by the first field."""
    sorted_structs = F.sort_array(F.collect_list(F.struct(*fields.values())))
    return [sorted_structs[field].alias(name) for name, field in fields.items()]


def _group_by_user_partition(rows: DataFrame, total_load: int) -> GroupedData:
    """Group rows into hash buckets by user, sized for ``total_load`` array elements overall."""
    num_slices = _estimate_task_count(rows, total_load)
    bucketed = rows.withColumn("slice", hash_bucket(num_slices, "user_id"))
    num_tasks = _estimate_task_count(rows, total_load // SLICES_PER_TASK)
    return bucketed.repartitionById(num_tasks, "slice").groupBy("slice")


def _estimate_task_count(rows: DataFrame, total_load: int) -> int:
    return max(math.ceil(total_load / MEETINGS_PER_TASK), task_count(rows.sparkSession))


def _bestseller_twins(
    popular: DataFrame, met: DataFrame, n: int, min_shared: int
) -> DataFrame:
    """Return the user pairs that can reach the top ``n`` on shared bestsellers alone.

    Users who gave the same bestsellers the same scores share a rating pattern. They tie as
    neighbours unless ``met`` also pairs them with the query user on long-tail products, so only the
    lowest few IDs are needed. Likewise, only a user's top few patterns are needed, since the first
    member of each outranks all later patterns.
    """
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(seed), "product_id", "score")) for seed in (0, 1)
    )
    members = popular.groupBy("user_id").agg(F.concat_ws(" ", *hashes).alias("pattern"))
    members = add_group_row_numbers(members, ["pattern"], ["user_id"], "position")
    query_users = members.join(popular.filter("asks"), "user_id", "left_semi")
    representative_reviews = popular.join(members.filter("position = 1"), "user_id")
    correlated = _find_correlated_patterns(
        representative_reviews, query_users, min_shared
    )
    members = members.withColumnRenamed("user_id", "neighbour_id")
    order = [F.desc("correlation"), F.desc("shared_products"), "neighbour_id"]
    rank_window = Window.partitionBy("own").orderBy(*order)
    correlated = correlated.join(members.filter("position = 1"), "pattern")
    correlated = correlated.withColumn("position", F.row_number().over(rank_window))
    correlated = materialize(
        correlated.select("own", "pattern", "fewer", "position"), "alike-patterns"
    )

    overlaps = met.join(members, "neighbour_id").groupBy("user_id", "pattern")
    overlaps = overlaps.agg(
        F.count("*").alias("count"), F.expr("count_if(position = 1) AS lost")
    )
    overlaps = materialize(
        overlaps.join(query_users, "user_id", "left_semi"), "met-twins"
    )
    extra_pattern_counts = overlaps.groupBy("user_id").agg(F.sum("lost").alias("lost"))
    candidates = query_users.selectExpr("user_id", "pattern AS own").join(
        extra_pattern_counts, "user_id", "left"
    )
    candidates = join_top_n_by_key(
        candidates, n + 1 + F.zeroifnull("lost"), correlated, ["own"]
    )
    candidates = candidates.drop("position", "lost").join(
        overlaps, ["user_id", "pattern"], "left"
    )
    # Take one extra, since the query user may be a member of the pattern.
    pairs = join_top_n_by_key(
        candidates, n + 1 + F.zeroifnull("count"), members, ["pattern"]
    )
    return pairs.filter("user_id != neighbour_id").select(_FLAGGED_PAIR_COLUMNS)


def _find_correlated_patterns(
    representative_reviews: DataFrame, query_users: DataFrame, min_shared: int
) -> DataFrame:
    """Pair each query user's ``own`` pattern with every positively correlated ``pattern``.

    Uses prefix filtering: two patterns with ``min_shared`` products in common still share one after
    each drops its ``min_shared - 1`` most reviewed. Patterns are joined on the remaining products,
    and their full overlap is then looked up.
    """
    patterns = representative_reviews.withColumn("user_id", F.col("pattern"))
    most_reviewed = top_per_group(
        patterns, ["user_id"], [F.desc("degree"), "product_id"], min_shared - 1
    )
    prefixes = materialize(
        patterns.join(most_reviewed, PAIR_KEYS, "left_anti"), "rarer-bestsellers"
    )
    pairs = _join_co_ratings(
        prefixes.join(query_users, "pattern", "left_semi"), prefixes
    )
    pairs = pairs.selectExpr(*_USER_PAIR_COLUMNS, _FEWER_BESTSELLERS_EXPR).distinct()
    correlated = _aggregate_moments(_looked_up(pairs, patterns, "fewer"), "fewer")
    correlated = correlated.filter(F.col("shared_products") >= min_shared)
    correlated = correlated.withColumn("correlation", _pearson_correlation()).filter(
        "correlation > 0"
    )
    return correlated.withColumnsRenamed({"user_id": "own", "neighbour_id": "pattern"})


def _looked_up(pairs: DataFrame, reviews: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the moments of each product in ``reviews`` that both users of a pair have rated.

    The join starts from the user with fewer products to avoid skew. A user with many products is
    also in many pairs, and would otherwise fan out to all of them for each pair in a single task.
    """

    def swap_unless_fewer(left: str, right: str, *aliases: str) -> list[str]:
        return [
            f"if(fewer, {left}, {right}) AS {aliases[0]}",
            f"if(fewer, {right}, {left}) AS {aliases[1]}",
        ]

    scores = reviews.select("user_id", "product_id", "score")
    co_ratings = (
        pairs.selectExpr(
            "fewer", *swap_unless_fewer(*_USER_PAIR_COLUMNS, "light", "heavy")
        )
        .join(scores.toDF("light", "product_id", "light_score"), "light")
        .join(
            scores.toDF("heavy", "product_id", "heavy_score"), ["heavy", "product_id"]
        )
        .selectExpr(
            "fewer",
            *swap_unless_fewer("light", "heavy", *_USER_PAIR_COLUMNS),
            *swap_unless_fewer(
                "light_score", "heavy_score", "score", "neighbour_score"
            ),
        )
    )
    return _select_moments(co_ratings, *extra_columns)


def _top_from_active_neighbours(
    neighbours: DataFrame, ratings: DataFrame, reviews: DataFrame, n: int
) -> DataFrame:
    """Return each user's top ``n`` unreviewed products using only very active neighbours."""
    queries = sparse.collect_sparse_vectors(
        neighbours.select(*_USER_PAIR_COLUMNS, "correlation"), "query"
    )
    items = sparse.collect_sparse_vectors(
        ratings.select("product_id", "neighbour_id", confidence()), "item"
    )
    queries, items = run_concurrently(
        reviews.sparkSession,
        lambda: materialize(queries.withColumn("depth", F.lit(n)), "neighbour-queries"),
        lambda: materialize(items, "liked-items"),
    )
    seen = lists.get_reviewed_pairs(reviews).join(queries, "query", "left_semi")
    matches = sparse.best_matches(
        queries, items, seen, min_shared=1, decimals=SUPPORT_DECIMALS
    )
    return lists.to_user_lists(matches).select(PAIR_KEYS)


def _as_neighbour_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.selectExpr(
        "product_id",
        "user_id AS neighbour_id",
        "score AS neighbour_score",
        "bestsellers AS neighbour_bestsellers",
    )


def _join_co_ratings(query_reviews: DataFrame, other_reviews: DataFrame) -> DataFrame:
    return salted_join(
        query_reviews.select(*PAIR_KEYS, "score", "bestsellers"),
        _as_neighbour_reviews(other_reviews),
        "product_id",
    )


def _select_moments(co_ratings: DataFrame, *extra_columns: str) -> DataFrame:
    values = [
        F.expr(expr).alias(name) for name, (_, expr) in _MOMENT_AGGREGATES.items()
    ]
    return co_ratings.select(*_USER_PAIR_COLUMNS, *extra_columns, *values)


def _aggregate_moments(moments: DataFrame, *extra_keys: str) -> DataFrame:
    aggregates = [
        F.expr(f"{agg_func}({name})").alias(name)
        for name, (agg_func, _) in _MOMENT_AGGREGATES.items()
    ]
    return moments.groupBy(*_USER_PAIR_COLUMNS, *extra_keys).agg(*aggregates)


def _pearson_correlation() -> Column:
    """Compute the rounded Pearson correlation from the moments; null if either side is constant."""
    covariance = F.expr("shared_products * xy - x * y")
    variances = F.expr(
        "(shared_products * xx - x * x) * (shared_products * yy - y * y)"
    )
    correlation = rounded_score(F.try_divide(covariance, F.sqrt(variances)))
    return F.when(F.expr("min_x < max_x AND min_y < max_y"), correlation)
