"""Recommendations from a trained factor model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.functions.parsing import pushdown_barrier
from reviewloom.functions.vectors import dot, norm, rounded_score
from reviewloom.operators import lists
from reviewloom.operators.cleaning import PAIR_KEYS
from reviewloom.operators.factors.model import FactorModel
from reviewloom.operators.joins import semi_join, salted_join
from reviewloom.operators.search import cosine, inner_product
from reviewloom.sources.scratch import ResultCache, materialize

AUDIENCE_SIZE = 10

APPROXIMATE_SHORTLIST = 256
EXACT_SHARE = 0.95


def recommend_for_users(
    model: FactorModel,
    reviews: DataFrame,
    users: DataFrame,
    layout_cache: ResultCache | None = None,
) -> DataFrame:
    """Return the top ``n`` unreviewed products for each ``user_id`` in both ``users`` and the model."""
    known_users = users.join(model.side("user"), "user_id").select(
        "user_id", "n", "user_factors"
    )
    queries = materialize(known_users.toDF("query", "depth", "weights"), "user-vectors")
    reviewed_pairs = lists.get_reviewed_pairs(semi_join(reviews, users, ["user_id"]))
    return lists.to_user_lists(
        inner_product.best_matches(queries, _items(model), reviewed_pairs, layout_cache)
    )


def recommend_for_all_users(
    model: FactorModel, reviews: DataFrame, n: int = lists.LIST_LENGTH
) -> DataFrame:
    """Return the top ``n`` unreviewed products for every user in the model."""
    queries = _build_user_queries(model, n)
    reviewed_pairs = lists.get_reviewed_pairs(reviews)
    return lists.to_user_lists(
        inner_product.best_matches(queries, _items(model), reviewed_pairs)
    )


def approx_recommend_for_all_users(
    model: FactorModel,
    reviews: DataFrame,
    n: int = lists.LIST_LENGTH,
    shortlist_size: int = APPROXIMATE_SHORTLIST,
    exact_share: float = EXACT_SHARE,
) -> DataFrame:
    """Return the approximate top ``n`` unreviewed products for every user.

    Results are exact for a fraction ``exact_share`` of users. For the rest, the search is limited
    to the ``shortlist_size`` products with the highest possible scores.
    """
    search_inputs = (
        _build_user_queries(model, n),
        _items(model),
        lists.get_reviewed_pairs(reviews),
    )
    return lists.to_user_lists(
        inner_product.find_pruned_matches(*search_inputs, shortlist_size, exact_share)
    )


def recommend_users_for_products(
    model: FactorModel, reviews: DataFrame, products: DataFrame, n: int = AUDIENCE_SIZE
) -> DataFrame:
    """For each known ``product_id``, return the top ``n`` users who have not reviewed it."""
    known_products = semi_join(model.side("product"), products, ["product_id"]).toDF(
        "query", "weights"
    )
    queries = materialize(
        known_products.withColumn("depth", F.lit(n)), "product-vectors"
    )
    reviewed_pairs = (
        semi_join(reviews, products, ["product_id"])
        .select(PAIR_KEYS)
        .toDF("query", "item")
    )
    matches = inner_product.best_matches(
        queries, model.side("user").toDF("item", "weights"), reviewed_pairs
    )
    return matches.selectExpr(
        "query AS product_id",
        "rank",
        "item AS user_id",
        "score AS recommendation_score",
    )


def explain(model: FactorModel, reviews: DataFrame, user_lists: DataFrame) -> DataFrame:
    """Annotate each recommendation with the most similar product the user has reviewed."""
    unit_vectors = _normalize_product_vectors(model)
    recommended = user_lists.join(
        unit_vectors.toDF("product_id", "weights"), "product_id"
    )
    recommended = materialize(recommended, "lists")
    reviewed = semi_join(reviews, recommended, ["user_id"]).select(
        "user_id", "product_id", "score"
    )
    reviewed = reviewed.join(unit_vectors.toDF("product_id", "theirs"), "product_id")
    reviewed = reviewed.withColumnRenamed("product_id", "reason")
    similarity = F.zeroifnull(rounded_score(dot("weights", "theirs")))
    nearest = F.min(F.struct((0 - similarity).alias("distance"), "reason", "score"))
    return (
        salted_join(recommended, reviewed, "user_id")
        .groupBy(*lists.USER_LIST_COLUMNS)
        .agg(
            nearest["reason"].alias("reviewed_product_id"),
            nearest["score"].alias("reviewed_score"),
            (0 - nearest["distance"]).alias("similarity_score"),
        )
    )


def find_similar_products(model: FactorModel, n: int = lists.LIST_LENGTH) -> DataFrame:
    """Return each product's ``n`` nearest neighbours by cosine similarity (0 for zero vectors)."""
    products = _normalize_product_vectors(model)
    is_nonzero = F.col("weights").isNotNull()
    queries = products.select(
        F.col("item").alias("query"), F.lit(n + 1).alias("depth"), "weights"
    )
    return lists.to_neighbour_lists(
        cosine.find_top_matches(
            queries.filter(is_nonzero), products.filter(is_nonzero)
        ),
        lists.zero_score_matches(
            queries.filter(is_nonzero), products.filter(~is_nonzero), n + 1
        ),
        lists.zero_score_matches(queries.filter(~is_nonzero), products, n + 1),
    )


def _build_user_queries(model: FactorModel, n: int) -> DataFrame:
    return model.side("user").toDF("query", "weights").withColumn("depth", F.lit(n))


def _items(model: FactorModel) -> DataFrame:
    return model.side("product").toDF("item", "weights")


def _normalize_product_vectors(model: FactorModel) -> DataFrame:
    """Scale the product vectors to unit length. Zero vectors become null."""
    products = _items(model).select(
        "*", pushdown_barrier(norm("weights").alias("length"))
    )
    length = F.col("length")
    unit_vector = F.when(
        length > 0, F.transform("weights", lambda weight: weight / length)
    )
    return materialize(
        products.select("item", unit_vector.alias("weights")), "directions"
    )
