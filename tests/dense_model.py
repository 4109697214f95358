"""Dense NumPy reference implementation used to validate the distributed factor model."""

import numpy as np
from pyspark.sql import DataFrame

from reviewloom import FactorSettings


class DenseReviews:
    """User-product confidence matrix built from prepared reviews, with both axes sorted by ID."""

    def __init__(self, reviews: DataFrame):
        scores = reviews.select("user_id", "product_id", "score").toPandas()
        matrix = scores.pivot(index="user_id", columns="product_id", values="score")
        self.users = list(matrix.index)
        self.products = list(matrix.columns)
        self.confidence = matrix.fillna(0).to_numpy() / 5
        self.reviewed = self.confidence > 0
        self.zero_loss = (self.reviewed + self.confidence).sum()

    def matrices(self, factors_df: DataFrame) -> list[np.ndarray]:
        """Return a model's user and product factor matrices."""
        factors = {
            (row.kind, row.entity_id): row.factors for row in factors_df.collect()
        }
        keys_by_kind = {"user": self.users, "product": self.products}
        assert len(factors) == len(self.users) + len(self.products)
        return [
            np.array([factors[kind, key] for key in keys])
            for kind, keys in keys_by_kind.items()
        ]

    def loss(
        self,
        user_factors: np.ndarray,
        product_factors: np.ndarray,
        regularisation: float,
    ) -> float:
        """Return the regularised loss summed over all user-product pairs."""
        errors = (1 + self.confidence) * (
            self.reviewed - user_factors @ product_factors.T
        ) ** 2
        squared_norms = (user_factors**2).sum(axis=1)[:, None] + (
            product_factors**2
        ).sum(axis=1)
        return errors.sum() + regularisation * squared_norms[self.reviewed].sum()

    def best_loss(self, settings: FactorSettings) -> float:
        """Return the loss reached by standard alternating least squares (ALS)."""
        user_factors = np.random.default_rng(0).normal(
            0, 0.1, (len(self.users), settings.factors)
        )
        for _ in range(settings.iterations):
            product_factors = solve_factors(
                self.confidence.T, user_factors, settings.regularisation
            )
            user_factors = solve_factors(
                self.confidence, product_factors, settings.regularisation
            )
        return self.loss(user_factors, product_factors, settings.regularisation)


def solve_factors(
    confidence: np.ndarray, fixed_factors: np.ndarray, regularisation: float
) -> np.ndarray:
    """Solve for the factors that minimise the loss for each row of ``confidence``."""

    def solve_row(row: np.ndarray) -> np.ndarray:
        ridge = regularisation * np.count_nonzero(row) * np.eye(fixed_factors.shape[1])
        return np.linalg.solve(
            fixed_factors.T * (1 + row) @ fixed_factors + ridge,
            (np.sign(row) + row) @ fixed_factors,
        )

    return np.array([solve_row(row) for row in confidence])


def top_n_recommendations(
    scores: np.ndarray, excluded: np.ndarray, row_keys: list, column_keys: list, n: int
) -> list:
    """Return each row's top ``n`` non-excluded columns as (row key, rank, column key, score)."""
    scores = np.where(excluded, -np.inf, scores.round(9))
    return [
        (row_key, rank, column_keys[column], scores[row, column])
        for row, row_key in enumerate(row_keys)
        for rank, column in enumerate(
            np.argsort(-scores[row], kind="stable")[:n], start=1
        )
        if not excluded[row, column]
    ]


def cosines(vectors: np.ndarray) -> np.ndarray:
    """Return the pairwise cosine similarity matrix, with 0 where either vector is zero."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    unit_vectors = vectors / np.where(norms > 0, norms, 1)
    return unit_vectors @ unit_vectors.T
