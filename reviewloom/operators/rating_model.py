"""Predict the score that a user would give a product."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.operators.cleaning import MAX_SCORE, MIN_SCORE, PAIR_KEYS
from reviewloom.operators.joins import join_lookup_tables
from reviewloom.sources.scratch import materialize

# Regularization: each bias is fitted as if its key had this many extra reviews with zero residual.
SHRINKAGE = 3.0
FIT_ITERATIONS = 2


@dataclass(frozen=True)
class RatingModel:
    """Baseline predictor: the global mean plus user and product biases (Koren, 2010).

    With only a few reviews per user, the data is too sparse for a more complex model.
    """

    mean: float
    users: DataFrame
    products: DataFrame

    @classmethod
    def fit(cls, reviews: DataFrame, shrinkage: float = SHRINKAGE) -> "RatingModel":
        """Alternately fit the product and user biases, each on the other's residuals."""
        mean = reviews.agg(F.avg("score")).first()[0] or (MIN_SCORE + MAX_SCORE) / 2

        def fit_biases(kind: str, fixed_biases: DataFrame | None) -> DataFrame:
            rows = reviews.select(*PAIR_KEYS, "score")
            residual = F.col("score") - mean
            if fixed_biases is not None:
                key, bias_column = fixed_biases.columns
                rows = join_lookup_tables(rows, {key: fixed_biases})
                residual = residual - F.col(bias_column)
            bias = (F.sum(residual) / (F.count("*") + shrinkage)).alias(
                f"{kind}_offset"
            )
            return materialize(rows.groupBy(f"{kind}_id").agg(bias), f"{kind}-offsets")

        user_biases = None
        for _ in range(FIT_ITERATIONS):
            product_biases = fit_biases("product", user_biases)
            user_biases = fit_biases("user", product_biases)
        return cls(mean, user_biases, product_biases)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``user_known``, ``product_known`` and a ``predicted_score`` on the rating scale."""
        estimate = (
            self.mean + F.zeroifnull("user_offset") + F.zeroifnull("product_offset")
        )
        clamped = F.least(F.greatest(estimate, F.lit(MIN_SCORE)), F.lit(MAX_SCORE))
        joined = join_lookup_tables(
            pairs, {"user_id": self.users, "product_id": self.products}, "left"
        )
        return joined.select(
            *pairs.columns,
            F.col("user_offset").isNotNull().alias("user_known"),
            F.col("product_offset").isNotNull().alias("product_known"),
            clamped.alias("predicted_score"),
        )
