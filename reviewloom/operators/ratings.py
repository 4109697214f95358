"""Smoothed product ratings and rating shift detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewloom.functions.parsing import pushdown_barrier, parse_votes
from reviewloom.functions.vectors import rounded_score
from reviewloom.sources.scratch import materialize

PRIOR_REVIEWS = 5

# A difference of this many standard errors is unlikely to occur by chance.
SHIFT_THRESHOLD = 3.0


def smoothed_mean(
    products: DataFrame, mean_column: str, weight_column: str, prior_reviews: float
) -> Column:
    """Smooth each materialized product's mean with ``prior_reviews`` reviews at the global mean."""
    weighted_sum = F.col(mean_column) * F.col(weight_column)
    global_mean = (
        products.agg(F.sum(weighted_sum) / F.sum(weight_column)).first()[0] or 0.0
    )
    return (weighted_sum + prior_reviews * global_mean) / (
        F.col(weight_column) + prior_reviews
    )


def compute_trusted_ratings(
    reviews: DataFrame, prior_reviews: float = PRIOR_REVIEWS
) -> DataFrame:
    """Compute each product's unweighted ``avg_score`` and Bayesian average ``trusted_score``.

    A review without votes has weight 1. Helpful votes move the weight towards 2, unhelpful ones
    towards 0. A prior of ``prior_reviews`` reviews at the global mean stops one review dominating.
    """
    helpful_votes, total_votes = parse_votes(F.col("helpfulness"))
    weight = 2.0 * (helpful_votes + 1) / (total_votes + 2)
    weighted = reviews.select("*", pushdown_barrier(weight.alias("weight")))
    product_stats = weighted.groupBy("product_id").agg(
        F.count("*").alias("review_count"),
        F.avg("score").alias("avg_score"),
        F.sum("weight").alias("review_weight"),
        F.expr("sum(weight * score) / sum(weight) AS trusted_score"),
    )
    product_stats = materialize(product_stats, "rating-sums")
    smoothed = smoothed_mean(
        product_stats, "trusted_score", "review_weight", prior_reviews
    )
    return product_stats.withColumn("trusted_score", smoothed)


def detect_rating_shifts(
    reviews: DataFrame, new_reviews: DataFrame, threshold: float = SHIFT_THRESHOLD
) -> DataFrame:
    """Compare each product's mean score in ``new_reviews`` with its mean in the stored reviews.

    Most products have too few reviews to estimate a standard deviation, so ``z_score`` uses that of
    all stored scores and is null if it is zero. ``shift`` is ``better``, ``worse`` or ``steady``.
    """
    stddev = reviews.agg(F.stddev_pop("score")).first()[0] or 0.0
    old_stats, new_stats = (
        df.groupBy("product_id").agg(
            F.count("*").alias(f"{prefix}_reviews"),
            F.avg("score").alias(f"{prefix}_avg_score"),
        )
        for prefix, df in (("old", reviews), ("new", new_reviews))
    )
    standard_error = stddev * F.expr("sqrt(1 / old_reviews + 1 / new_reviews)")
    z_score = rounded_score(
        F.try_divide(F.expr("new_avg_score - old_avg_score"), standard_error)
    )
    shift = F.when(z_score >= threshold, "better").when(z_score <= -threshold, "worse")
    joined = old_stats.join(new_stats, "product_id")
    return joined.withColumns({"z_score": z_score, "shift": shift.otherwise("steady")})
