"""Blend the factor model, title similarity and product ratings into one list per user.

The factor model favours products with many reviews, while title similarity is independent of
popularity. Their scores are not comparable, so the lists are combined using reciprocal rank
fusion (Cormack, Clarke and Büttcher, 2009).
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.functions.vectors import rounded_score
from reviewloom.operators import lists
from reviewloom.operators.cleaning import MAX_SCORE, PAIR_KEYS
from reviewloom.operators.numbering import join_top_n, top_n_rows
from reviewloom.operators.ratings import PRIOR_REVIEWS, smoothed_mean


@dataclass(frozen=True)
class BlendSettings:
    """Weights and parameters for reciprocal rank fusion.

    A product scores ``weight / (rank_offset + rank)`` for each list it appears in: the model and
    title lists, both of length ``depth``, and the top-rated fallback list for users with no model
    recommendations. The sum is multiplied by the product's smoothed rating divided by ``MAX_SCORE``.
    """

    model_weight: float = 1.0
    title_weight: float = 0.8
    rating_weight: float = 0.1
    rank_offset: int = 5
    depth: int = 20
    prior_reviews: float = PRIOR_REVIEWS


DEFAULT_BLEND_SETTINGS = BlendSettings()


def blend_recommendations(
    users: DataFrame,
    model_lists: DataFrame,
    title_lists: DataFrame,
    products: DataFrame,
    settings: BlendSettings = DEFAULT_BLEND_SETTINGS,
    n: int = lists.LIST_LENGTH,
) -> DataFrame:
    """Return the top ``n`` products per user, with each signal's rank and the smoothed rating."""
    rating = smoothed_mean(
        products, "avg_score", "review_count", settings.prior_reviews
    )
    product_ratings = products.select(
        "product_id", rating.alias("smoothed_rating"), "review_count"
    )
    sort_order = [rounded_score(F.col("smoothed_rating")).desc(), "product_id"]
    fallback_users = (
        users.select("user_id")
        .dropna()
        .distinct()
        .join(model_lists, "user_id", "left_anti")
    )
    rating_lists = join_top_n(
        fallback_users, F.lit(n), top_n_rows(product_ratings, sort_order, n), n
    )

    signals = {
        "model_rank": (model_lists, settings.model_weight),
        "title_rank": (title_lists, settings.title_weight),
        "rating_rank": (rating_lists, settings.rating_weight),
    }
    weighted_rankings = [
        ranking.select(
            *PAIR_KEYS,
            "rank",
            F.lit(signal).alias("signal"),
            F.lit(weight).alias("weight")
        )
        for signal, (ranking, weight) in signals.items()
    ]
    ranks = [
        F.min(F.when(F.col("signal") == name, F.col("rank"))).alias(name)
        for name in signals
    ]
    rrf_score = F.sum(F.col("weight") / (settings.rank_offset + F.col("rank"))).alias(
        "points"
    )
    fused = (
        reduce(DataFrame.union, weighted_rankings)
        .groupBy(*PAIR_KEYS)
        .agg(rrf_score, *ranks)
    )
    score = rounded_score(F.col("points") * F.col("smoothed_rating") / MAX_SCORE)
    scored = fused.join(product_ratings, "product_id").withColumn(
        "recommendation_score", score
    )
    recommendations = lists.top_n_per_user(scored, n)
    return recommendations.select(
        *lists.USER_LIST_COLUMNS, *signals, "smoothed_rating", "review_count"
    )
