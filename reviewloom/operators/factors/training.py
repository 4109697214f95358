"""Fit the factor model by alternating least squares (ALS)."""

import logging
import math
from collections.abc import Iterator
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.operators.cleaning import PAIR_KEYS
from reviewloom.operators.factors.blocks import ReviewBlocks
from reviewloom.operators.factors.model import (
    DEFAULT_SETTINGS,
    VECTOR_COLUMNS,
    VECTORS_TABLE,
    FactorModel,
    FactorSettings,
)
from reviewloom.operators.ids import OTHER_KIND
from reviewloom.session import discarding_shuffles
from reviewloom.sources.scratch import LoopState, materialize
from reviewloom.sources.store import Store

log = logging.getLogger(__name__)


def fit(
    reviews: DataFrame,
    settings: FactorSettings = DEFAULT_SETTINGS,
    start: FactorModel | None = None,
) -> FactorModel:
    """Fit a vector for every user and product in the prepared, materialized reviews.

    Empty input gives an empty model. Pass ``start`` to warm-start from an existing model; new users
    and products are initialised randomly.
    """
    spark = reviews.sparkSession
    with discarding_shuffles(spark), ReviewBlocks(
        reviews, settings.iterations
    ) as blocks:
        products = blocks.iterate(_init_user_factors(blocks, settings, start), settings)
        users = materialize(blocks.refit("user", products, settings), "users")
    vectors = _with_entity_columns(users, "user").union(
        _with_entity_columns(products, "product")
    )
    return FactorModel(vectors.select(VECTOR_COLUMNS), settings)


def fit_stepwise(
    reviews: DataFrame, store: Store, settings: FactorSettings = DEFAULT_SETTINGS
) -> Iterator[float]:
    """Train one iteration at a time, yielding each loss after checkpointing it with its vectors.

    If ``store`` has a checkpoint for the same reviews and settings, its losses are yielded first
    and training resumes from it. Every version of the store can be loaded as a model.
    """
    (digest,) = reviews.agg(F.bit_xor(F.xxhash64(*PAIR_KEYS, "score"))).first()
    if digest is None:
        return
    run_metadata = {"settings": asdict(settings), "reviews_digest": digest}
    losses = (
        store.properties["losses"]
        if run_metadata.items() <= store.properties.items()
        else []
    )
    yield from losses
    if len(losses) == settings.iterations:
        return

    with ReviewBlocks(reviews, settings.iterations - len(losses)) as blocks:
        users = _init_user_factors(
            blocks, settings, FactorModel.load(store) if losses else None
        )
        product_state = LoopState("products")
        while len(losses) < settings.iterations:
            with discarding_shuffles(store.spark), store.next_version(
                **run_metadata
            ) as draft:
                products = product_state.advance(
                    blocks.refit("product", users, settings)
                )
                users = blocks.refit("user", products, settings)
                vectors = _with_entity_columns(users, "user").union(
                    _with_entity_columns(products, "product")
                )
                saved_vectors = draft.replace(VECTORS_TABLE, vectors)
                users = saved_vectors.filter("kind = 'user'").withColumnRenamed(
                    "entity_id", "key"
                )
                losses = draft.properties["losses"] = [
                    *losses,
                    users.agg(F.sum("loss")).first()[0],
                ]
            log.info("Iteration %d reached a loss of %.6g", len(losses), losses[-1])
            yield losses[-1]


def fold_in(model: FactorModel, reviews: DataFrame, kind: str = "user") -> DataFrame:
    """Fit user or product vectors to materialized reviews, holding the other side fixed.

    Every review's key on the fixed side must already be in the model.
    """
    if reviews.isEmpty():
        return model.vectors.limit(0)
    fixed_kind = OTHER_KIND[kind]
    with ReviewBlocks(reviews) as blocks:
        fixed_vectors = (
            model.side(fixed_kind)
            .toDF("key", "factors")
            .join(blocks.routes(fixed_kind), "key", "left")
        )
        refitted = _with_entity_columns(
            blocks.refit(kind, fixed_vectors, model.settings), kind
        )
        return materialize(refitted.select(VECTOR_COLUMNS), "folded-in")


def _init_user_factors(
    blocks: ReviewBlocks, settings: FactorSettings, start: FactorModel | None
) -> DataFrame:
    """Initialise user vectors from ``start``, falling back to small pseudo-random values."""
    scale = 0.1 * 2.0**-63 / math.sqrt(settings.factors)
    seed = F.lit(settings.seed)
    indices = map(F.lit, range(1, settings.factors + 1))
    factors = F.array(
        *((F.xxhash64(seed, "key", i) * scale).cast("float") for i in indices)
    )
    users = blocks.routes("user")
    if start is not None:
        users = users.join(start.side("user").toDF("key", "factors"), "key", "left")
        factors = F.coalesce("factors", factors)
    return materialize(users.withColumn("factors", factors), "starting-users")


def _with_entity_columns(vectors: DataFrame, kind: str) -> DataFrame:
    return vectors.withColumn("kind", F.lit(kind)).withColumnRenamed("key", "entity_id")
