"""Near-duplicate detection with SimHash and an exact vantage-point tree (VP-tree) search.

The top levels of the tree partition the distinct fingerprints into overlapping shards, so every
close pair is co-located in at least one shard. Each task builds the subtree for its shard. Only the
top levels are built from a sample, so sampling affects shard balance but never the result.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewloom.functions.buckets import hash_bucket
from reviewloom.llm.kernels import hamming
from reviewloom.llm.rows import Groups, document_key, filter_by_key, text_or_empty
from reviewloom.operators.graph import connected_components
from reviewloom.session import task_count
from reviewloom.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

MIN_SHARD_POINTS = 1_024
MAX_SHARD_POINTS = 2_000_000
SAMPLE_PER_SHARD = 32
MAX_SAMPLE = 250_000


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return each document's ``key`` and ``bits``, its 64-bit SimHash as a signed integer.

    Only A to Z are lowercased, and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 hash of more than half of the space-joined shingles, including duplicates. Text
    with fewer than ``shingle_words`` words forms one shingle. Null or blank text hashes to zero.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    texts = docs.select(document_key(), text_or_empty())
    schema = texts.select("key").schema.toDDL() + ", bits bigint"
    return texts.mapInArrow(
        partial(hamming.fingerprint_batches, width=shingle_words), schema
    )


def find_close_fingerprints(
    simhashes: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return unique pairs ``a``, ``b`` of distinct ``bits`` within Hamming ``max_distance``."""
    points, count = materialize_with_count(
        simhashes.select("bits").dropna().distinct(), "fingerprints"
    )
    return _search_shards(points, count, max_distance, hamming.shard_pairs).distinct()


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, hex ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Documents are connected if their ``fingerprints`` differ in at most ``max_distance`` bits. Each
    connected component is identified by its smallest ``doc_id``. Null and empty texts are matched
    like any other. Rows with null ids are included, and ``component_id`` is null only if all ids in
    the component are null. Duplicate rows are preserved, other columns are ignored, and empty input
    returns an empty result.
    """
    return _components(docs, shingle_words, max_distance).select(
        "key.doc_id",
        F.format_string("%016x", "bits").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``simhash_groups`` component, preserving all columns.

    The row with the smallest ``doc_id`` is kept. Ties are broken deterministically.
    """
    components = _components(docs, shingle_words, max_distance).filter(
        "component_rows > 1"
    )
    is_first = (F.col("key") == F.col("first")).alias("is_first")
    duplicates = (
        components.groupBy("key", is_first).count().filter("NOT is_first OR count > 1")
    )
    duplicates, counts = materialize_with_metrics(
        duplicates, "copies", all=F.count("*"), first=F.count_if("is_first")
    )
    unique_docs = filter_by_key(docs, duplicates, counts["all"], "left_anti")
    if not counts["first"]:
        return unique_docs
    # Duplicates of a group's first document share its key, so a key filter cannot separate them.
    tied_docs = filter_by_key(
        docs, duplicates.filter("is_first"), counts["first"], "left_semi"
    )
    rows = tied_docs.select(document_key(), F.struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.xxhash64(F.to_json("row")))
    )
    return unique_docs.union(
        rows.withColumn("place", row_number).filter("place = 1").select("row.*")
    )


def _components(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``key`` and ``bits``, with its component's ``first`` key and row count."""
    simhashes = materialize(fingerprints(docs, shingle_words), "fingerprints")
    nulls_last = F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")
    unique_hashes = simhashes.groupBy("bits").agg(
        F.count("*").alias("n_rows"), F.min(nulls_last).alias("lowest")
    )
    unique_hashes, count = materialize_with_count(
        unique_hashes, "distinct-fingerprints"
    )

    edges = _search_shards(
        unique_hashes.select("bits"), count, max_distance, hamming.shard_forest
    )
    labels = connected_components(edges).toDF("bits", "label")
    clustered = unique_hashes.join(labels, "bits", "left").filter(
        "label IS NOT NULL OR n_rows > 1"
    )
    clustered = materialize(
        clustered.withColumn("label", F.coalesce("label", "bits")), "shared"
    )
    components = clustered.groupBy("label").agg(
        F.count("*").alias("n_rows"),
        F.sum("n_rows").alias("component_rows"),
        F.min("lowest")["key"].alias("first"),
    )
    members = clustered.select("bits", "label", F.col("n_rows").alias("copies"))
    members = Groups.store(components, "label").attach(members)
    members = members.select(
        "bits", F.col("copies").alias("n_rows"), "component_rows", "first"
    )
    return (
        Groups.store(members, "bits")
        .attach(simhashes, "left")
        .withColumn("first", F.coalesce("first", "key"))
        .fillna(1, "component_rows")
    )


def _search_shards(
    points: DataFrame, count: int, max_distance: int, search_fn
) -> DataFrame:
    """Shard ``count`` distinct points and return the pairs ``a``, ``b`` found by ``search_fn``."""
    if not 0 <= max_distance <= hamming.BITS:
        raise ValueError(f"The distance must be from 0 to {hamming.BITS} bits.")
    spark = points.sparkSession
    shard_size = min(
        max(count // task_count(spark), MIN_SHARD_POINTS), MAX_SHARD_POINTS
    )
    stride = max(shard_size // SAMPLE_PER_SHARD, count // MAX_SAMPLE + 1)
    sample = points.filter(hash_bucket(stride, "bits") == 0).collect()
    sample = np.array([row.bits for row in sample], np.int64)
    tree = hamming.build_vp_tree(sample, max_distance, SAMPLE_PER_SHARD)
    return (
        points.mapInArrow(partial(hamming.route, tree=tree), "shard int, bits bigint")
        .repartition(task_count(spark), "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: search_fn(shard, max_distance), "a bigint, b bigint"
        )
    )
