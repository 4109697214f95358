"""Model-free recommendations based on the correlation of user and product score sequences.

The sequences are aligned by position, not by a shared user or product, so this is a weak signal
used only as a fallback when no model exists. Sequences of different lengths score 0. Equal-length
sequences score their Pearson correlation, or null (ranked last) if either is constant.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.functions.parsing import pushdown_barrier
from reviewloom.functions.vectors import fingerprint, norm, pearson, array_sum
from reviewloom.operators import lists
from reviewloom.operators.cleaning import PAIR_KEYS
from reviewloom.operators.ids import (
    ENTITY_COLUMNS,
    KINDS,
    explode_by_entity,
    filter_by_kind,
)
from reviewloom.operators.joins import semi_join, packed_key, salted_join
from reviewloom.operators.numbering import (
    join_top_n_by_key,
    add_row_numbers,
    add_group_row_numbers,
)
from reviewloom.operators.search import cosine
from reviewloom.operators.statistics import entity_activity
from reviewloom.session import run_concurrently
from reviewloom.sources.scratch import materialize

# Longer sequences are never collected into a single row. They rarely have equal lengths, and those
# that do are joined by position.
MAX_GATHERED_LENGTH = 20_000

_SCORE_COLUMNS = ["user_id", "product_id", "recommendation_score"]


def score_pairs(reviews: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute ``correlation`` for each distinct, unreviewed pair of a known user and product."""
    activity = materialize(entity_activity(reviews), "activity")
    pairs = lists.exclude_seen(pairs.select(PAIR_KEYS).distinct(), reviews)
    for kind in KINDS:
        counts = filter_by_kind(activity, kind).withColumnRenamed(
            "review_count", f"{kind}_reviews"
        )
        pairs = pairs.join(counts, f"{kind}_id")
    pairs = materialize(pairs, "pairs")
    same_length = F.col("user_reviews") == F.col("product_reviews")
    return pairs.join(
        _correlate(reviews, pairs.filter(same_length)), PAIR_KEYS, "left"
    ).select(
        "user_id",
        "product_id",
        "user_reviews",
        "product_reviews",
        F.when(same_length, F.col("recommendation_score"))
        .otherwise(0.0)
        .alias("correlation"),
    )


def recommend(reviews: DataFrame, users: DataFrame, longest: int) -> DataFrame:
    """Return the top ``n <= longest`` unreviewed products for each known ``user_id`` in ``users``.

    A user with L reviews excludes at most L products, so each candidate source supplies only its
    top ``n + L``. This avoids scoring any user against the whole catalogue.
    """
    has_variance = (F.min("score") < F.max("score")).alias("varies")
    stats = (
        explode_by_entity(reviews, "score")
        .groupBy(*ENTITY_COLUMNS)
        .agg(F.count("*").alias("length"), has_variance)
    )
    stats = materialize(stats, "sequence-shapes")
    products = filter_by_kind(stats, "product")
    users = users.join(filter_by_kind(stats, "user"), "user_id").withColumn(
        "depth", F.expr("n + length")
    )
    users = materialize(users, "users")
    matches, backfill = run_concurrently(
        reviews.sparkSession,
        lambda: _top_correlated_products(
            reviews, users.filter("varies"), products.filter("varies")
        ),
        lambda: _backfill_candidates(users, products),
    )
    ranked = lists.top_n_per_user(
        lists.exclude_seen(matches.union(backfill), reviews), longest
    )
    recommendations = ranked.join(users.select("user_id", "n"), "user_id").filter(
        "rank <= n"
    )
    return recommendations.select(lists.USER_LIST_COLUMNS)


def _correlate(reviews: DataFrame, pairs: DataFrame) -> DataFrame:
    """Correlate materialized pairs with equal-length sequences, with no limit on the length."""
    scores = semi_join(
        explode_by_entity(reviews, "seq", "score"),
        explode_by_entity(pairs),
        ENTITY_COLUMNS,
    )
    scores = add_group_row_numbers(scores, ENTITY_COLUMNS, ["seq"], "position").drop(
        "seq"
    )
    product_scores = filter_by_kind(scores, "product").withColumnRenamed(
        "score", "product_score"
    )
    return (
        pairs.select(PAIR_KEYS)
        .join(filter_by_kind(scores, "user"), "user_id")
        .join(product_scores, ["product_id", "position"])
        .groupBy("user_id", "product_id")
        .agg(pearson("score", "product_score").alias("recommendation_score"))
    )


def _top_correlated_products(
    reviews: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each user's top ``depth`` products among those with the same sequence length.

    Pearson correlation is the cosine similarity of the mean-centred sequences. Users with identical
    sequences, which is very common for short ones, share a single search query.
    """
    common_lengths = users.select("length").intersect(products.select("length"))
    owners = users.select(F.lit("user"), "user_id", "length", "depth").union(
        products.select(F.lit("product"), "product_id", "length", F.lit(None))
    )
    owners = owners.toDF(*ENTITY_COLUMNS, "length", "depth").join(
        common_lengths, "length", "left_semi"
    )
    owners = materialize(owners, "sequence-owners")
    is_short = F.col("length") <= MAX_GATHERED_LENGTH

    sequences = _normalize_sequences(reviews, owners.filter(is_short))
    user_vectors = filter_by_kind(sequences, "user")
    queries = user_vectors.groupBy("query", "weights").agg(
        F.max("depth").cast("int").alias("depth")
    )
    items = filter_by_kind(sequences, "product").select(
        F.col("product_id").alias("item"), "weights"
    )
    matches = cosine.find_top_matches(materialize(queries, "sequence-queries"), items)
    matches = materialize(matches.drop("depth"), "sequence-matches")
    scored = user_vectors.join(matches, "query").filter("rank <= depth")
    scored = scored.select("user_id", "item", "score").toDF(*_SCORE_COLUMNS)

    oversized = owners.filter(~is_short).drop("depth")
    if oversized.isEmpty():
        return scored
    pairs = salted_join(
        filter_by_kind(oversized, "user"),
        filter_by_kind(oversized, "product"),
        "length",
    )
    return scored.union(_correlate(reviews, materialize(pairs, "long-pairs")))


def _normalize_sequences(reviews: DataFrame, owners: DataFrame) -> DataFrame:
    """Mean-centre and L2-normalize each entity's ordered scores; ``query`` is their fingerprint."""
    ordered_scores = F.sort_array(F.collect_list(F.struct("seq", "score")))["score"]
    scores = explode_by_entity(reviews, "seq", "score").join(owners, ENTITY_COLUMNS)
    rows = scores.groupBy(packed_key(ENTITY_COLUMNS), "depth").agg(
        ordered_scores.alias("scores")
    )
    rows = rows.select(
        "*", pushdown_barrier((array_sum("scores") / F.size("scores")).alias("mean"))
    )
    centred = F.transform("scores", lambda score: score - F.col("mean"))
    rows = rows.select("*", pushdown_barrier(norm(centred).alias("spread")))
    weights = F.transform(centred, lambda value: value / F.col("spread")).alias(
        "weights"
    )
    query = fingerprint("scores").alias("query")
    return materialize(rows.select("packed.*", "depth", query, weights), "sequences")


def _backfill_candidates(users: DataFrame, products: DataFrame) -> DataFrame:
    """Return each user's ``depth`` lowest product keys that score 0, plus null-scored fallbacks.

    The candidate pool depends only on the user's sequence length. It is drawn from the lowest keys
    in the catalogue, limited to the depth plus the number of products with that length.
    """
    indexed_products = add_row_numbers(
        products, ["product_id"], "position", start=1
    ).withColumnsRenamed({"length": "product_length", "varies": "product_varies"})
    lengths = users.groupBy("length").agg(F.max("depth").alias("deepest"))
    lengths = lengths.join(products.groupBy("length").count(), "length", "left")
    pool_size = F.col("deepest") + F.zeroifnull("count")
    category = (
        F.when(F.col("product_length") != F.col("length"), "other_length")
        .when(F.col("product_varies"), "varying")
        .otherwise("constant")
    )
    pool = join_top_n_by_key(lengths, pool_size, indexed_products, [])
    pool = pool.select("length", "deepest", category.alias("shape"), "product_id")
    pool = add_group_row_numbers(pool, ["length", "shape"], ["product_id"], "position")
    return (
        join_top_n_by_key(
            users, F.col("depth"), pool.filter("position <= deepest"), ["length"]
        )
        .filter("NOT (varies AND shape = 'varying')")
        .withColumn(
            "recommendation_score", F.when(F.col("shape") == "other_length", 0.0)
        )
        .select(_SCORE_COLUMNS)
    )
