"""Blocked ALS updates: refit user factors with product factors fixed, or vice versa.

Keys are hash-partitioned into blocks of bounded size. A refit sends each fixed vector once to every
block that needs it, and each block solves for its own keys. Hot keys are not assigned to a block:
their reviews are split up, and the partial sums of their normal equations are combined and solved.

Up to ``MAX_POSTING_BLOCKS``, blocks exchange vectors and partial Gram matrices by message passing,
with one message per pair of blocks, so one job can run several iterations. A hot key's partial sums
are then computed where its partners were solved and sent to its *home* block. The arithmetic, and
therefore the model, is the same. Long runs on large inputs partition by ``communities`` instead of
by hash, which shuffles far fewer vectors and also leaves the model unchanged.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.functions.buckets import hash_bucket
from reviewloom.kernels import least_squares
from reviewloom.operators.cleaning import PAIR_KEYS, confidence
from reviewloom.operators.factors import communities
from reviewloom.operators.factors.model import FactorSettings
from reviewloom.operators.ids import KINDS, OTHER_KIND, filter_by_kind
from reviewloom.operators.matrices import gram_matrix, sum_arrays
from reviewloom.operators.statistics import entity_activity
from reviewloom.sources.scratch import LoopState, materialize

MAX_REVIEWS_PER_BLOCK = 1_500_000
MIN_REVIEWS_PER_BLOCK = 20_000

# Keys with more reviews than this are treated as hot keys.
MAX_REVIEWS_PER_KEY = 500_000

# Message passing needs one message per pair of blocks.
MAX_POSTING_BLOCKS = 128
BROADCAST_ITERATIONS = 5

# Messages stay on disk until their job ends, so cap iterations times reviews per job.
POSTED_REVIEWS = 20_000_000

# Community detection shuffles about as much as one iteration, so it does not pay off on small runs.
MIN_COMMUNITY_REVIEWS = 1_000_000
MIN_COMMUNITY_ITERATIONS = 4

_BLOCK_SCHEMA = (
    "block int, owners binary, partners binary, entries binary, links binary"
)
_MESSAGE_SCHEMA = (
    "block int, sender int, unnamed binary, vectors binary, gram binary, sums binary"
)
_SOLUTION_BATCH_SCHEMA = "block int, number int, solved binary"
_SOLUTION_SCHEMA = "key string, review_count bigint, factors array<float>, loss double"


class ReviewBlocks:
    """Materialized reviews, partitioned into ALS blocks and cached inside a ``with`` statement.

    Input and output vectors have the columns ``key``, ``factors`` and ``needed_by`` (the other
    side's blocks that contain the key's reviews), plus ``home`` under message passing. Refitted
    rows also have ``review_count`` and ``loss``, which sums to the objective. The planned number of
    ``iterations`` determines whether partitioning by community is worth its cost.
    """

    def __init__(self, reviews: DataFrame, iterations: int = 1):
        review_count = reviews.count()
        cores = reviews.sparkSession.sparkContext.defaultParallelism
        self._count = choose_block_count(review_count, cores)
        hot_keys = _find_hot_keys(reviews) if review_count > MAX_REVIEWS_PER_KEY else {}
        self._posts = self._count <= MAX_POSTING_BLOCKS
        self._hot_kinds = set(hot_keys)
        reviews = reviews.select(*PAIR_KEYS, confidence())
        is_large_run = (
            review_count >= MIN_COMMUNITY_REVIEWS
            and iterations >= MIN_COMMUNITY_ITERATIONS
        )
        if is_large_run and self._posts and self._count > 1:
            self._reviews = communities.assign_blocks(
                reviews, _exclude_hot_keys(reviews, hot_keys), self._count
            )
        else:
            home_columns = {
                f"{kind}_home": hash_bucket(self._count, f"{kind}_id") for kind in KINDS
            }
            self._reviews = reviews.withColumns(home_columns)
        for kind in KINDS:
            self._place(kind, hot_keys.get(kind))
        split_kinds = () if self._posts else hot_keys
        self._split = {
            kind: self._side(kind).filter("block IS NULL") for kind in split_kinds
        }
        self._blocked = {kind: self._packed(kind) for kind in KINDS}
        iteration_limit = POSTED_REVIEWS // max(review_count, 1) if self._posts else 1
        self.iterations_per_job = max(1, min(BROADCAST_ITERATIONS, iteration_limit))

    def __enter__(self) -> "ReviewBlocks":
        for reviews in (*self._blocked.values(), *self._split.values()):
            reviews.persist()
        return self

    def __exit__(self, *_) -> None:
        for reviews in (*self._blocked.values(), *self._split.values()):
            reviews.unpersist()

    def routes(self, kind: str) -> DataFrame:
        """Return the routing table (``key``, ``needed_by``, ``home``) for users or products."""
        needed_by = F.collect_set("partner_block").alias("needed_by")
        return (
            self._side(kind).groupBy("key").agg(needed_by, F.max("home").alias("home"))
        )

    def refit(
        self, kind: str, fixed_vectors: DataFrame, settings: FactorSettings
    ) -> DataFrame:
        """Solve for one side's vectors, given all of the other side's materialized vectors."""
        if self._posts:
            messages = self._sent(kind, fixed_vectors, settings.regularisation)
            return self._solved(kind, messages, settings.regularisation)
        gram = gram_matrix(fixed_vectors, "factors", settings.factors)
        solved = self._refit_blocks(kind, fixed_vectors, gram, settings.regularisation)
        if kind in self._split:
            return solved.union(
                self._refit_hot_keys(kind, fixed_vectors, gram, settings.regularisation)
            )
        return solved

    def iterate(self, users: DataFrame, settings: FactorSettings) -> DataFrame:
        """Run ALS from materialized user vectors; return the final product vectors, materialized."""
        product_state = LoopState("products")
        remaining_iterations = settings.iterations - 1
        if not self._posts:
            user_state = LoopState("users")
            products = self.refit("product", users, settings)
            for _ in range(remaining_iterations):
                users = user_state.advance(
                    self.refit("user", product_state.advance(products), settings)
                )
                products = self.refit("product", users, settings)
            return product_state.advance(products)

        messages = self._sent("product", users, settings.regularisation)
        for iteration in range(remaining_iterations):
            if iteration % self.iterations_per_job:
                messages = self._relayed("product", messages, settings.regularisation)
            else:
                checkpointed = self._relayed_through(
                    product_state, messages, settings.regularisation
                )
                if not product_state.count:
                    break
                messages = checkpointed
            messages = self._relayed("user", messages, settings.regularisation)
        return product_state.advance(
            self._solved("product", messages, settings.regularisation)
        )

    def _sent(
        self, kind: str, fixed_vectors: DataFrame, regularisation: float
    ) -> DataFrame:
        """Build one side's incoming messages from the other side's materialized vectors."""
        num_blocks = self._count

        def build_block_messages(reviews: pa.Table, vectors: pa.Table) -> pa.Table:
            vectors = least_squares.sort_by_block_order(vectors, reviews)
            return least_squares.build_messages(
                vectors, num_blocks, regularisation, reviews, as_solved=True
            )

        def build_batch_messages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for vectors in least_squares.coalesce_vector_batches(batches):
                yield from least_squares.build_messages(
                    vectors, num_blocks, regularisation
                ).to_batches()

        columns = ["key", "factors", "needed_by"]
        if kind not in self._hot_kinds:
            return fixed_vectors.select(columns).mapInArrow(
                build_batch_messages, _MESSAGE_SCHEMA
            )
        home_block = F.coalesce("home", hash_bucket(num_blocks, "key"))
        blocked_vectors = fixed_vectors.select(*columns, home_block.alias("block"))
        return self._delivered(OTHER_KIND[kind], blocked_vectors).applyInArrow(
            build_block_messages, _MESSAGE_SCHEMA
        )

    def _solved(
        self, kind: str, messages: DataFrame, regularisation: float
    ) -> DataFrame:
        """Solve for one side's vectors from its incoming messages."""
        num_blocks = self._count

        def solve(block_key: tuple, reviews: pa.Table, incoming: pa.Table) -> pa.Table:
            solved = least_squares.solve_from_messages(
                reviews, incoming, num_blocks, regularisation
            )
            if not solved.num_rows:
                return pa.table({})
            return solved.append_column("home", pa.repeat(*block_key, solved.num_rows))

        cogrouped = self._delivered(kind, messages)
        return cogrouped.applyInArrow(
            solve, f"{_SOLUTION_SCHEMA}, needed_by array<int>, home int"
        )

    def _relayed(
        self, kind: str, messages: DataFrame, regularisation: float
    ) -> DataFrame:
        """Refit one side from its incoming messages and return the messages for the other side."""
        num_blocks = self._count

        def solve_and_send(reviews: pa.Table, incoming: pa.Table) -> pa.Table:
            solved = least_squares.solve_from_messages(
                reviews, incoming, num_blocks, regularisation
            )
            return least_squares.build_messages(
                solved, num_blocks, regularisation, reviews, as_solved=True
            )

        return self._delivered(kind, messages).applyInArrow(
            solve_and_send, _MESSAGE_SCHEMA
        )

    def _relayed_through(
        self, product_state: LoopState, messages: DataFrame, regularisation: float
    ) -> DataFrame:
        """Refit the products like ``_relayed``, but checkpoint their vectors to end the job."""
        num_blocks = self._count

        def solve(block_key: tuple, reviews: pa.Table, incoming: pa.Table) -> pa.Table:
            solved = least_squares.solve_from_messages(
                reviews, incoming, num_blocks, regularisation
            )
            return least_squares.to_bundles(
                solved, num_blocks, regularisation, reviews, *block_key
            )

        def build_batch_messages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for bundles in least_squares.coalesce_vector_batches(batches):
                for outgoing in least_squares.bundles_to_messages(bundles, num_blocks):
                    yield from outgoing.to_batches()

        checkpointed = product_state.advance(
            self._delivered("product", messages).applyInArrow(
                solve, _SOLUTION_BATCH_SCHEMA
            )
        )
        return checkpointed.mapInArrow(build_batch_messages, _MESSAGE_SCHEMA)

    def _delivered(self, kind: str, rows: DataFrame):
        return (
            self._blocked[kind]
            .groupBy("block")
            .cogroup(self._by_block(rows).groupBy("block"))
        )

    def _place(self, kind: str, hot_keys: DataFrame | None) -> None:
        """Assign each review to its key's ``block``, or to a salt bucket (``piece``) if it is hot."""
        key = f"{kind}_id"
        if hot_keys is None:
            with_salt_counts = self._reviews.withColumn(
                "pieces", F.lit(None).cast("bigint")
            )
        else:
            with_salt_counts = self._reviews.join(hot_keys, key, "left")
        partition_columns = {
            f"{kind}_block": F.when(F.col("pieces").isNull(), F.col(f"{kind}_home")),
            f"{kind}_piece": hash_bucket(F.col("pieces"), *PAIR_KEYS),
        }
        self._reviews = with_salt_counts.withColumns(partition_columns).drop("pieces")

    def _side(self, kind: str) -> DataFrame:
        return self._reviews.selectExpr(
            f"{kind}_block AS block",
            f"{kind}_piece AS piece",
            f"{kind}_id AS key",
            f"{OTHER_KIND[kind]}_id AS partner",
            f"{OTHER_KIND[kind]}_block AS partner_block",
            "confidence",
            f"{kind}_home AS home",
            f"{OTHER_KIND[kind]}_home AS partner_home",
        )

    def _packed(self, kind: str) -> DataFrame:
        def pack(reviews: pa.Table) -> pa.Table:
            return least_squares.pack_block(reviews)

        reviews = (
            self._side(kind)
            .filter("block IS NOT NULL OR partner_block IS NULL")
            .drop("piece")
        )
        by_home_block = reviews.repartitionById(self._count, "home").groupBy("home")
        return self._by_block(by_home_block.applyInArrow(pack, _BLOCK_SCHEMA))

    def _refit_blocks(
        self,
        kind: str,
        fixed_vectors: DataFrame,
        gram: np.ndarray,
        regularisation: float,
    ) -> DataFrame:
        def solve(reviews: pa.Table, vectors: pa.Table) -> pa.Table:
            if not reviews.num_rows:
                return pa.table({})
            return least_squares.solve_block(reviews, vectors, gram, regularisation)

        replicated = self._by_block(
            fixed_vectors.selectExpr("explode(needed_by) AS block", "key", "factors")
        )
        cogrouped = (
            self._blocked[kind].groupBy("block").cogroup(replicated.groupBy("block"))
        )
        return cogrouped.applyInArrow(
            solve, f"{_SOLUTION_SCHEMA}, needed_by array<int>"
        )

    def _refit_hot_keys(
        self,
        kind: str,
        fixed_vectors: DataFrame,
        gram: np.ndarray,
        regularisation: float,
    ) -> DataFrame:
        def compute_partial_sums(bucket: pa.Table) -> pa.Table:
            return least_squares.equation_sums(bucket, regularisation)

        def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                least_squares.solve_sums(batch, gram, regularisation)
                for batch in batches
            )

        partner_vectors = fixed_vectors.selectExpr("key AS partner", "factors")
        salted_groups = (
            self._split[kind].join(partner_vectors, "partner").groupBy("key", "piece")
        )
        partial_sums = salted_groups.applyInArrow(
            compute_partial_sums, "key string, sums array<double>"
        )
        solved = sum_arrays(partial_sums, ["key"], "sums").mapInArrow(
            solve, _SOLUTION_SCHEMA
        )
        return solved.withColumn(
            "needed_by", F.sequence(F.lit(0), F.lit(self._count - 1))
        )

    def _by_block(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self._count, "block").sortWithinPartitions("block")


def choose_block_count(reviews: int, cores: int) -> int:
    """Return the fewest blocks that fit the reviews, rounded up to full task waves where possible."""
    min_blocks = math.ceil(reviews / MAX_REVIEWS_PER_BLOCK)
    full_wave_blocks = max(1, math.ceil(min_blocks / cores)) * cores
    if min_blocks <= MAX_POSTING_BLOCKS:
        full_wave_blocks = min(full_wave_blocks, MAX_POSTING_BLOCKS)
    return max(
        1, min_blocks, min(reviews // MIN_REVIEWS_PER_BLOCK + 1, full_wave_blocks)
    )


def _exclude_hot_keys(reviews: DataFrame, hot_keys: dict[str, DataFrame]) -> DataFrame:
    for kind, keys in hot_keys.items():
        reviews = reviews.join(keys, f"{kind}_id", "left_anti")
    return reviews


def _find_hot_keys(reviews: DataFrame) -> dict[str, DataFrame]:
    """Return the hot keys and their salt bucket counts (``pieces``) for each kind that has any."""
    num_salts = F.ceil(F.col("review_count") / MAX_REVIEWS_PER_KEY)
    hot_keys = (
        entity_activity(reviews).withColumn("pieces", num_salts).filter("pieces > 1")
    )
    hot_keys = materialize(hot_keys.drop("review_count"), "hot-keys")
    (kinds,) = hot_keys.agg(F.collect_set("kind")).first()
    return {kind: filter_by_kind(hot_keys, kind) for kind in kinds}
