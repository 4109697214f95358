"""The trained factor model, its hyperparameters and its persistence."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.operators.ids import ENTITY_COLUMNS, filter_by_kind
from reviewloom.sources.store import Draft, Store

VECTORS_TABLE = "vectors"
VECTOR_COLUMNS = [*ENTITY_COLUMNS, "review_count", "factors"]


@dataclass(frozen=True)
class FactorSettings:
    """Training hyperparameters. The same settings and reviews produce the same model."""

    factors: int = 50
    regularisation: float = 0.01
    iterations: int = 15
    seed: int = 42

    def __post_init__(self):
        if min(self.factors, self.regularisation, self.iterations) <= 0:
            raise ValueError(
                f"Factors, regularisation and iterations must be positive: {self}"
            )


DEFAULT_SETTINGS = FactorSettings()


@dataclass(frozen=True)
class FactorModel:
    """A trained matrix factorisation model.

    ``vectors`` has ``kind`` (user or product), ``entity_id``, ``review_count`` and ``factors``.
    """

    vectors: DataFrame
    settings: FactorSettings

    def side(self, kind: str) -> DataFrame:
        """Return the user or product vectors as ``<kind>_id`` and ``<kind>_factors``."""
        factors = F.col("factors").alias(f"{kind}_factors")
        return filter_by_kind(self.vectors, kind).select(f"{kind}_id", factors)

    def write(self, draft: Draft) -> "FactorModel":
        """Write the model to a draft version and return the written copy."""
        draft.properties["settings"] = asdict(self.settings)
        return FactorModel(draft.replace(VECTORS_TABLE, self.vectors), self.settings)

    def save(self, store: Store) -> "FactorModel":
        """Publish the model as the store's next version and return the saved copy."""
        with store.next_version() as draft:
            return self.write(draft)

    @classmethod
    def load(cls, store: Store) -> "FactorModel":
        """Load the model from the version that ``store`` points to."""
        vectors = store.read(VECTORS_TABLE).select(VECTOR_COLUMNS)
        return cls(vectors, FactorSettings(**store.properties["settings"]))
