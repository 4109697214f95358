"""Algorithms on the bipartite user-product review graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.kernels.components import label_nodes
from reviewloom.operators.cleaning import PAIR_KEYS
from reviewloom.operators.ids import ENTITY_COLUMNS, KINDS, OTHER_KIND, filter_by_kind
from reviewloom.operators.joins import join_lookup_tables
from reviewloom.operators.statistics import entity_activity
from reviewloom.sources.scratch import LoopState, materialize

CORE_MIN_REVIEWS = 5

# During k-core pruning, rewrite the reviews once less than this fraction of their keys remains.
REWRITE_SHARE = 0.75

# Contract the graph until at most this many edges remain, then finish in a single task.
MAX_RESIDUAL_EDGES = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to its component's representative, ``label``.

    Each pass merges every node into its lowest-hash neighbour, unless its own hash is lower. This
    randomised contraction takes logarithmically many passes even on a long chain. High-degree nodes
    do not cause skew, because their neighbours are reduced by partial aggregation.
    """
    merge_history, edge_state = [], LoopState("edges")
    edges = edge_state.advance(_distinct_edges(edges))
    while not merge_history or edge_state.count > MAX_RESIDUAL_EDGES:
        merge_targets = materialize(_find_merge_targets(edges), "merges")
        merge_history.append(merge_targets)
        remapped = edges.join(merge_targets.toDF("a", "new_a"), "a").join(
            merge_targets.toDF("b", "new_b"), "b"
        )
        edges = edge_state.advance(
            _distinct_edges(remapped.select("new_a", "new_b").toDF("a", "b"))
        )

    schema = edges.toDF("node", "label").schema
    labels = edges.groupBy(F.lit(True)).applyInArrow(label_nodes, schema)
    for merge_targets in reversed(merge_history):
        labelled = merge_targets.join(labels.toDF("target", "label"), "target", "left")
        labels = labelled.select("node", F.coalesce("label", "target").alias("label"))
    return labels


def review_components(reviews: DataFrame) -> DataFrame:
    """Return each user's and product's component, identified by its lowest product id, with sizes."""
    # Reduce to a product-only graph by linking each user's products to the one with the lowest id.
    min_products = reviews.groupBy("user_id").agg(F.min("product_id").alias("node"))
    min_products = materialize(min_products, "anchors")
    with_min_product = join_lookup_tables(
        reviews.select(PAIR_KEYS), {"user_id": min_products}
    )
    edges = with_min_product.select("product_id", "node").toDF("a", "b")
    products = reviews.select("product_id").distinct()
    nodes = (
        min_products.select(
            F.lit("user").alias("kind"), F.col("user_id").alias("entity_id"), "node"
        )
        .union(products.select(F.lit("product"), "product_id", "product_id"))
        .join(connected_components(edges), "node", "left")
        .select(*ENTITY_COLUMNS, F.coalesce("label", "node").alias("label"))
    )
    nodes = materialize(nodes, "nodes")
    is_product = F.col("kind") == "product"
    components = nodes.groupBy("label").agg(
        F.min(F.when(is_product, F.col("entity_id"))).alias("component"),
        F.count_if(~is_product).alias("user_count"),
        F.count_if(is_product).alias("product_count"),
    )
    return join_lookup_tables(
        nodes, {"label": materialize(components, "components")}
    ).drop("label")


def compute_k_core(
    reviews: DataFrame, min_reviews: int = CORE_MIN_REVIEWS
) -> DataFrame:
    """Return the largest subset in which every user and product has at least ``min_reviews``.

    ``reviews`` must be materialized. Users and products below the threshold are pruned iteratively.
    Each pass looks up the reviews of the keys just removed and decrements their neighbours' counts.
    The reviews are rewritten without the removed keys once enough are gone to justify a full pass.
    """
    is_low_degree = F.col("review_count") < min_reviews
    count_state = LoopState("review-counts")
    review_state = LoopState("core-reviews")
    counts = count_state.advance(entity_activity(reviews))
    key_count_at_rewrite = count_state.count
    while not (low_degree_keys := counts.filter(is_low_degree)).isEmpty():
        if count_state.count < REWRITE_SHARE * key_count_at_rewrite:
            reviews = review_state.advance(
                _join_review_counts(reviews, counts).select(*PAIR_KEYS, "score")
            )
            key_count_at_rewrite = count_state.count
        user_neighbours, product_neighbours = (
            reviews.join(
                filter_by_kind(low_degree_keys, kind), f"{kind}_id", "left_semi"
            ).select(
                F.lit(other_kind).alias("kind"),
                F.col(f"{other_kind}_id").alias("entity_id"),
            )
            for kind, other_kind in OTHER_KIND.items()
        )
        decrements = (
            user_neighbours.union(product_neighbours).groupBy(*ENTITY_COLUMNS).count()
        )
        new_count = (F.col("review_count") - F.zeroifnull("count")).alias(
            "review_count"
        )
        remaining = (
            counts.filter(~is_low_degree)
            .join(decrements, ENTITY_COLUMNS, "left")
            .select(*ENTITY_COLUMNS, new_count)
        )
        counts = count_state.advance(remaining)
    return _join_review_counts(reviews, counts)


def _join_review_counts(reviews: DataFrame, counts: DataFrame) -> DataFrame:
    """Attach review counts, dropping reviews whose user or product is missing from ``counts``."""
    count_tables = {
        f"{kind}_id": filter_by_kind(counts, kind).withColumnRenamed(
            "review_count", f"{kind}_reviews"
        )
        for kind in KINDS
    }
    with_counts = join_lookup_tables(reviews.select(*PAIR_KEYS, "score"), count_tables)
    return with_counts.select(*PAIR_KEYS, "score", "user_reviews", "product_reviews")


def _find_merge_targets(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``target`` with the lowest hash among itself and its neighbours."""
    endpoints = [
        F.struct(F.xxhash64(column), F.col(column).alias("key"))
        for column in ("a", "b")
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("end")
    )
    return candidates.groupBy("node").agg(F.min("end")["key"].alias("target"))


def _distinct_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(F.least("a", "b"), F.greatest("a", "b")).toDF(
        "a", "b"
    )
    return canonical_edges.filter("a != b").distinct()
