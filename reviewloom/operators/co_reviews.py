"""Item-item similarity for products reviewed by the same users.

A regular user's products form a *basket*. Nearly all product pairs occur in only one basket and
share no other user except possibly the *hub*: the most active user, which usually represents all
anonymous users. These pairs are scored and pruned within their basket. Only the rest need a lookup.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewloom.functions.vectors import BOUND_TOLERANCE, rounded_score
from reviewloom.operators.joins import busy_keys
from reviewloom.operators.lists import LIST_LENGTH
from reviewloom.operators.numbering import add_row_numbers, top_per_group
from reviewloom.operators.search import sparse
from reviewloom.session import run_concurrently, task_count
from reviewloom.sources.scratch import materialize, materialize_with_metrics

MIN_SHARED_USERS = 2

# Target number of pairs per task, small enough to aggregate in memory.
PAIRS_PER_TASK = 1_000_000


def co_reviewed(
    reviews: DataFrame, n: int = LIST_LENGTH, min_shared: int = MIN_SHARED_USERS
) -> DataFrame:
    """Return each product's top ``n`` related products by cosine similarity of user scores.

    Pairs are generated from regular users' small baskets. Contributions from heavy users are joined
    in afterwards, and pairs linked only by heavy users come from a pruned top-``n`` search.
    """
    heavy_users = busy_keys(reviews, "user_id")
    most_active = F.max_by("user_id", F.struct("degree", "user_id"))
    heavy_user_count, hub_id = heavy_users.agg(F.count("*"), most_active).first()
    is_hub = F.col("user_id").eqNullSafe(hub_id)
    ratings = reviews.select("user_id", "product_id", "score").join(
        heavy_users, "user_id", "left"
    )
    products = _index_products(ratings, is_hub)
    indexed_ratings = ratings.join(products, "product_id")
    heavy, (baskets, num_partitions) = run_concurrently(
        reviews.sparkSession,
        lambda: materialize(
            indexed_ratings.filter("degree IS NOT NULL"), "active-reviews"
        ),
        lambda: _build_baskets(indexed_ratings.filter("degree IS NULL")),
    )

    lookup_pairs = _generate_pairs(
        baskets.selectExpr("filter(basket, x -> x.has_others) AS basket")
    )
    if heavy_user_count >= min_shared:
        lookup_pairs = lookup_pairs.union(
            _top_heavy_user_pairs(heavy, products, n, min_shared)
        )
    lookup_pairs = materialize(_aggregate_pairs(lookup_pairs), "doubtful-pairs")
    pair_dfs = [
        _aggregate_pairs(_generate_pairs(baskets, num_partitions)).filter("users > 1"),
        _top_single_basket_pairs(baskets, num_partitions, n, min_shared),
        lookup_pairs,
        _looked_up(lookup_pairs, heavy.filter(~is_hub)),
    ]
    pairs = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), pair_dfs
    )
    pairs = (
        pairs.repartition("a")
        .groupBy("a", "b")
        .agg(
            (F.max("users") + F.count("added")).alias("users"),
            (F.max("overlap") + F.zeroifnull(F.sum("added"))).alias("overlap"),
        )
    )
    for side in ("a", "b"):
        details = products.select("id", "product_id", "length", "hub")
        pairs = pairs.join(
            details.toDF(side, f"key_{side}", f"length_{side}", f"hub_{side}"), side
        )
    cosine = F.expr("(overlap + zeroifnull(hub_a * hub_b)) / (length_a * length_b)")
    related = (
        pairs.withColumn(
            "shared_users", F.expr("users + int(hub_a * hub_b IS NOT NULL)")
        )
        .filter(F.col("shared_users") >= min_shared)
        .withColumn("cosine", rounded_score(cosine))
        .selectExpr(
            "stack(2, key_a, key_b, key_b, key_a) AS (product_id, related_product_id)",
            "shared_users",
            "cosine",
        )
    )
    ranked = top_per_group(
        related, ["product_id"], [F.desc("cosine"), "related_product_id"], n
    )
    return ranked.select(
        "product_id", "rank", "related_product_id", "shared_users", "cosine"
    )


def _index_products(ratings: DataFrame, is_hub: Column) -> DataFrame:
    """Return each product's ``id`` in key order, L2 norm (``length``) and ``hub`` score, if any.

    ``has_others`` is true if a heavy user other than the hub has reviewed the product.
    """
    products = ratings.groupBy("product_id").agg(
        F.expr("sqrt(sum(score * score)) AS length"),
        F.max(F.when(is_hub, F.col("score"))).alias("hub"),
        F.bool_or(F.col("degree").isNotNull() & ~is_hub).alias("has_others"),
    )
    return materialize(
        add_row_numbers(products, ["product_id"], "id"), "numbered-products"
    )


def _build_baskets(regular_ratings: DataFrame) -> tuple[DataFrame, int]:
    """Return baskets, each sorted by ``length`` and ``id``, and a partition count for the pairs."""
    entry = F.struct("length", "id", "score", "hub", "has_others")
    baskets = regular_ratings.repartition("user_id").groupBy("user_id")
    baskets = baskets.agg(F.sort_array(F.collect_list(entry)).alias("basket")).select(
        "basket"
    )
    size = F.size("basket").cast("bigint")
    pairs = F.zeroifnull(F.sum(size * (size - 1) / 2))
    baskets, metrics = materialize_with_metrics(
        baskets.filter(size > 1), "baskets", pairs=pairs
    )
    num_partitions = math.ceil(metrics["pairs"] / PAIRS_PER_TASK)
    return baskets, max(num_partitions, task_count(regular_ratings.sparkSession))


def _generate_pairs(baskets: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Generate each basket's pairs ``a``, ``b``, optionally repartitioning by ``a``.

    The shuffle happens before the arrays of ``b`` values are exploded. Each pair is emitted once
    per basket with the lower-norm product first, so a popular product is rarely ``a``.
    """
    arrays = baskets.selectExpr("basket.id AS ids", "basket.score AS scores")
    rows = arrays.selectExpr("*", "posexplode(ids) AS (place, a)").filter(
        "place + 1 < size(ids)"
    )
    tail_exprs = (
        f"slice({name}, place + 2, size({name})) AS {name}" for name in arrays.columns
    )
    rows = rows.selectExpr("a", "scores[place] AS score", *tail_exprs)
    rows = rows.repartition(num_partitions, "a") if num_partitions else rows
    pairs = rows.selectExpr("*", "posexplode(ids) AS (place, b)")
    return pairs.selectExpr("a", "b", "1 AS users", "score * scores[place] AS overlap")


def _aggregate_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(
        *(F.sum(name).alias(name) for name in ("users", "overlap"))
    )


def _top_single_basket_pairs(
    baskets: DataFrame, num_partitions: int, n: int, min_shared: int
) -> DataFrame:
    """Return each product's top ``n`` pairs, scored using only a single basket and the hub.

    Additional shared users only increase the similarity, so a pair with none cannot outrank these.
    """

    def cosine(other: Column) -> Column:
        product = F.col("own")
        dot_product = product["score"] * other["score"] + F.zeroifnull(
            product["hub"] * other["hub"]
        )
        return dot_product / (product["length"] * other["length"])

    eligible = F.filter(
        "basket", lambda x: 1 + x["hub"].isNotNull().cast("int") >= min_shared
    )
    rows = baskets.select(eligible.alias("basket")).withColumn(
        "own", F.explode("basket")
    )
    # The lowest-norm vectors tend to score highest. They may include the product itself.
    seed_scores = F.sort_array(
        F.transform(F.slice("basket", 1, 2 * max(n, 1)), cosine), asc=False
    )
    rows = rows.withColumn(
        "floor", F.zeroifnull(F.get(seed_scores, n)) - BOUND_TOLERANCE
    )
    pairs = (
        rows.withColumn("other", F.explode("basket"))
        .filter(
            F.expr("own.id != other.id") & (cosine(F.col("other")) >= F.col("floor"))
        )
        .select(
            F.col("own.id").alias("own_id"),
            F.col("other.id").alias("other_id"),
            F.expr("own < other AS is_first"),
            F.expr("own.score * other.score AS overlap"),
            rounded_score(cosine(F.col("other"))).alias("cosine"),
        )
        .repartition(num_partitions, "own_id")
        .groupBy("own_id", "other_id", "is_first")
        .agg(F.max("overlap").alias("overlap"), F.max("cosine").alias("cosine"))
    )
    return top_per_group(
        pairs, ["own_id"], [F.desc("cosine"), "other_id"], n
    ).selectExpr(
        "if(is_first, own_id, other_id) AS a",
        "if(is_first, other_id, own_id) AS b",
        "1 AS users",
        "overlap",
    )


def _looked_up(pairs: DataFrame, heavy: DataFrame) -> DataFrame:
    """Return one dot product term (``added``) per pair and ``heavy`` user with both products."""
    scores = heavy.select("user_id", "id", "score")
    return (
        pairs.join(scores.toDF("user_id", "a", "score_a"), "a")
        .join(scores.toDF("user_id", "b", "score_b"), ["b", "user_id"])
        .selectExpr("a", "b", "score_a * score_b AS added")
    )


def _top_heavy_user_pairs(
    heavy: DataFrame, products: DataFrame, n: int, min_shared: int
) -> DataFrame:
    """Return each product's top ``n`` pairs ``a``, ``b``, scored using only heavy users."""
    items = sparse.collect_sparse_vectors(
        heavy.selectExpr("product_id", "user_id", "score / length"), "item"
    )
    items = materialize(items.filter(F.size("terms") >= min_shared), "active-vectors")
    queries = items.withColumnRenamed("item", "query").withColumn("depth", F.lit(n + 1))
    matches = sparse.best_matches(queries, items, min_shared=min_shared).filter(
        "query != item"
    )
    sort_keys = products.select("product_id", F.struct("length", "id"))
    for side in ("query", "item"):
        matches = matches.join(sort_keys.toDF(side, f"{side}_place"), side)
    return matches.selectExpr(
        "least(query_place, item_place).id AS a",
        "greatest(query_place, item_place).id AS b",
        "0 AS users",
        "0D AS overlap",
    )
