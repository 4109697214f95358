"""Detect product variants with near-duplicate titles, such as one item in several colours.

Candidate pairs are generated by prefix filtering. With terms ordered from rarest to most common,
two similar vectors must share a term at which the product of their suffix norms still meets the
cosine threshold. This leaves roughly the one or two rarest terms of each title as join keys. Most
joined pairs, such as products of the same brand, differ in another high-weight term, so bit
signatures prune them before they are shuffled. Identical vectors are deduplicated first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewloom.functions.buckets import signature_bit
from reviewloom.functions.parsing import pushdown_barrier
from reviewloom.functions.vectors import (
    BOUND_TOLERANCE,
    fingerprint,
    rounded_score,
    sparse_dot,
    array_sum,
)
from reviewloom.operators import lists
from reviewloom.operators.graph import connected_components
from reviewloom.operators.joins import salted_join
from reviewloom.operators.search import sparse
from reviewloom.operators.titles import TitleIndex
from reviewloom.sources.scratch import materialize

VARIANT_COSINE_THRESHOLD = 0.9

# A prefix term shared by more vectors than this is a hot key. Its vectors are first compared
# against a single pivot vector.
CROWD_SIZE = 500

# Number of top-weighted terms per vector to check against each candidate's bit signature.
SCREENED_TERMS = 8

_PREFIX_COLUMNS = ["term", "vector_id", "weight", "rest_norm", "strongest", "bits"]


def find_similar_pairs(
    index: TitleIndex, threshold: float = VARIANT_COSINE_THRESHOLD
) -> DataFrame:
    """Return all product pairs whose title cosine similarity is at least ``threshold``."""
    product_vectors, vectors = _deduplicate_vectors(index)
    prefixes = _select_prefix_terms(vectors, threshold)
    similar_pairs = _verify(
        _generate_candidate_pairs(prefixes, prefixes, threshold), vectors, threshold
    )
    edges = similar_pairs.union(
        vectors.filter("copies > 1").select("vector_id", "vector_id", F.lit(1.0))
    )
    product_vectors = product_vectors.join(
        index.products.select("product_id", "title"), "product_id"
    )
    product_vectors = materialize(
        product_vectors.select("vector_id", "product_id", "title"), "members"
    )
    product_edges = materialize(
        edges.join(product_vectors.toDF("a", "one", "one_title"), "a"),
        "linked-products",
    )
    pairs = salted_join(
        product_edges, product_vectors.toDF("b", "other", "other_title"), "b"
    )
    return pairs.filter("a != b OR one < other").select(
        F.least("one", "other").alias("product_a"),
        F.greatest("one", "other").alias("product_b"),
        "similarity_score",
        (F.col("one_title") == F.col("other_title")).alias("same_title"),
    )


def group_variants(
    index: TitleIndex, products: DataFrame, threshold: float = VARIANT_COSINE_THRESHOLD
) -> DataFrame:
    """Group products into connected components of similar titles and aggregate their ratings."""
    assignments = _assign_variant_groups(index, products, threshold)
    total_reviews = F.sum("review_count")
    group_stats = assignments.groupBy("family").agg(
        F.min("product_id").alias("group_id"),
        F.count("*").alias("group_size"),
        total_reviews.alias("group_reviews"),
        (F.sum(F.col("avg_score") * F.col("review_count")) / total_reviews).alias(
            "group_avg_score"
        ),
    )
    joined = assignments.select("product_id", "family").join(
        materialize(group_stats, "groups"), "family"
    )
    return joined.drop("family")


def find_similar_without_variants(
    index: TitleIndex, products: DataFrame, n: int = lists.LIST_LENGTH
) -> DataFrame:
    """Return up to ``n`` similar variant groups per product, excluding its own group.

    Each group is represented and scored by its most reviewed product, which must share a term
    with the query product.
    """
    assignments = _assign_variant_groups(index, products, VARIANT_COSINE_THRESHOLD)
    most_reviewed = F.min_by(
        "product_id", F.struct(-F.col("review_count"), "product_id")
    )
    representatives = materialize(
        assignments.groupBy("family").agg(most_reviewed.alias("item")), "shown-variants"
    )
    items = materialize(
        index.items.join(representatives, "item", "left_semi"), "shown-vectors"
    )
    same_group_pairs = assignments.join(representatives, "family").selectExpr(
        "product_id AS query", "item"
    )
    queries = index.items.withColumnRenamed("item", "query").withColumn(
        "depth", F.lit(n)
    )
    return lists.to_product_lists(
        sparse.best_matches(queries, items, excluded=same_group_pairs)
    )


def _assign_variant_groups(
    index: TitleIndex, products: DataFrame, threshold: float
) -> DataFrame:
    """Return each product's rating statistics and its variant group key, ``family``."""
    product_vectors, vectors = _deduplicate_vectors(index)
    labels = connected_components(_spanning_edges(vectors, threshold)).toDF(
        "vector_id", "label"
    )
    # A product without terms has no vector, so it forms a singleton group.
    singleton_key = F.when(F.col("vector_id").isNull(), F.col("product_id"))
    group_key = F.struct(
        F.coalesce("label", "vector_id").alias("vector"), singleton_key.alias("product")
    )
    products = products.join(product_vectors, "product_id", "left").join(
        labels, "vector_id", "left"
    )
    products = products.select(
        "product_id", "review_count", "avg_score", group_key.alias("family")
    )
    return materialize(products, "families")


def _spanning_edges(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return enough edges ``a``, ``b`` to preserve the similarity graph's connected components.

    For each hot term, vectors that match the pivot (the lowest ``vector_id``) are connected
    through it and skip pairwise comparison, so a large cluster of near-duplicates costs one
    comparison per vector.
    """
    prefixes = _select_prefix_terms(vectors, threshold)
    hot_terms = prefixes.groupBy("term").agg(
        F.min("vector_id").alias("a"), F.count("*").alias("size")
    )
    hot_terms = materialize(hot_terms.filter(F.col("size") > CROWD_SIZE), "crowds")
    if hot_terms.isEmpty():
        return _verify(
            _generate_candidate_pairs(prefixes, prefixes, threshold), vectors, threshold
        )
    pivot_edges = prefixes.join(hot_terms, "term").selectExpr(
        "a", "vector_id AS b", "term"
    )
    pivot_edges = materialize(_verify(pivot_edges, vectors, threshold), "spokes")
    matched = pivot_edges.withColumnRenamed("b", "vector_id")
    unmatched = prefixes.join(matched, ["term", "vector_id"], "left_anti")
    remaining_edges = _verify(
        _generate_candidate_pairs(unmatched, prefixes, threshold), vectors, threshold
    )
    return remaining_edges.union(pivot_edges.drop("term"))


def _deduplicate_vectors(index: TitleIndex) -> tuple[DataFrame, DataFrame]:
    """Return each product's ``vector_id`` and the distinct vectors with their ``copies`` count."""
    fingerprinted = index.vectors.withColumn(
        "vector_id", fingerprint("terms", "term_counts")
    )
    vectors = fingerprinted.groupBy("vector_id", "terms", "weights").agg(
        F.count("*").alias("copies")
    )
    return fingerprinted.select("product_id", "vector_id"), materialize(
        vectors, "distinct-vectors"
    )


def _select_prefix_terms(vectors: DataFrame, threshold: float) -> DataFrame:
    terms = sparse.ordered_terms(
        vectors, "vector_id", sparse.document_frequencies(vectors)
    )
    prefixes = terms.filter(F.col("tail") + BOUND_TOLERANCE >= threshold)
    with_bits = vectors.withColumn("bits", F.transform("terms", signature_bit))
    top_terms = F.slice(
        F.sort_array(F.arrays_zip("weights", "bits"), asc=False), 1, SCREENED_TERMS
    )
    signature = F.aggregate(
        "bits", F.lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
    )
    signatures = with_bits.select(
        "vector_id", top_terms.alias("strongest"), signature.alias("bits")
    )
    prefixes = prefixes.select("vector_id", "term", "weight", "rest_norm").join(
        signatures, "vector_id"
    )
    return materialize(prefixes.select(_PREFIX_COLUMNS), "early-terms")


def _generate_candidate_pairs(
    left: DataFrame, right: DataFrame, threshold: float
) -> DataFrame:
    """Return vector pairs ``a < b`` that share a prefix term and could meet ``threshold``."""
    joined = salted_join(
        left.toDF("term", "a", "weight_a", "rest_a", "strongest_a", "bits_a"),
        right.toDF("term", "b", "weight_b", "rest_b", "strongest_b", "bits_b"),
        "term",
    )
    suffix_bound = F.expr("weight_a * weight_b + rest_a * rest_b") + BOUND_TOLERANCE
    overlap_bound = _overlap_norm_bound("strongest_a", "bits_b") * _overlap_norm_bound(
        "strongest_b", "bits_a"
    )
    candidates = joined.filter("a != b").filter(
        F.when(suffix_bound >= threshold, overlap_bound >= threshold)
    )
    return candidates.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def _overlap_norm_bound(top_terms_col: str, signature_col: str) -> Column:
    """Return an upper bound on a unit vector's norm over the terms shared with another vector."""
    missing_terms = F.filter(
        top_terms_col, lambda term: term["bits"].bitwiseAND(F.col(signature_col)) == 0
    )
    missing_norm_sq = array_sum(
        F.transform(missing_terms, lambda term: term["weights"] * term["weights"])
    )
    return F.sqrt(1 + BOUND_TOLERANCE - missing_norm_sq)


def _verify(pairs: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Score vector pairs ``a``, ``b`` and keep those with ``similarity_score >= threshold``."""
    weights = vectors.select("vector_id", F.map_from_arrays("terms", "weights"))
    score = rounded_score(sparse_dot("vector_a", "vector_b")).alias("similarity_score")
    return (
        pairs.join(weights.toDF("a", "vector_a"), "a")
        .join(weights.toDF("b", "vector_b"), "b")
        .select(*pairs.columns, pushdown_barrier(score))
        .filter(F.col("similarity_score") >= threshold)
    )
