"""Near-duplicate detection for embeddings using lattice-based locality-sensitive hashing (LSH).

Each hash table quantizes a random projection of the vector to points of the E8 lattice. Vectors in
the same region are shuffled to one task, where each probes its own cell and the nearest
neighbouring cells, and candidates are verified by cosine similarity. A link is counted only in the
first table that finds it, so tasks return counts and a spanning forest instead of pairs. Identical
vectors are deduplicated before the search.

A region too large for one task is split by cell. Each vector is then sent only to the cells it
probes, so its replication factor stops growing with the size of the region.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewloom.functions.buckets import hash_bucket
from reviewloom.llm.kernels.lattice import (
    LatticeHash,
    cell_batches,
    link_tile,
    region_batches,
)
from reviewloom.llm.rows import Groups
from reviewloom.operators.graph import connected_components
from reviewloom.session import task_count
from reviewloom.sources.scratch import materialize, materialize_with_count

MIN_COSINE = 0.93
RECALL = 0.995

# Target tile size. Small regions are packed into shared tiles and larger ones are split.
VECTORS_PER_TILE = 8_192

_TILE_COLUMNS = ["node", "rank", "block", "embedding", "copies", "table", "length"]


def embedding_groups(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    lattice: LatticeHash = LatticeHash(),
) -> DataFrame:
    """Group the rows of ``vectors`` (``vec_id``, ``embedding``, ``label``) into near-duplicates.

    Only vectors with the same label and dimension are compared. Pairs below ``min_cosine``, in
    double precision, are never linked. A pair exactly at the threshold is found with probability
    ``recall``, and more similar pairs with higher probability. Each output row has ``n_links``, the
    number of other rows directly linked to it; ``component_id``, the smallest ``vec_id`` in its
    connected component; and ``kept``, whether ``component_id`` equals its own ``vec_id``.

    A row has no links if its label is null, or its vector is null, empty, all zeros or contains a
    null or infinite element. Duplicate rows are preserved and linked to each other. Rows with a
    null id are included; ``component_id`` is null only if every id in the component is null. Extra
    columns are ignored, and empty input produces empty output.
    """
    if not 0 < min_cosine <= 1 or not 0 < recall < 1:
        raise ValueError("Need 0 < min_cosine <= 1 and 0 < recall < 1.")
    rows = _with_content_hash(vectors)
    distinct = (
        rows.filter("content IS NOT NULL")
        .groupBy("content", "block", "embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("lowest"))
    )
    n_tables = lattice.tables_for(min_cosine, recall)
    hashed = distinct.mapInArrow(
        partial(region_batches, lattice=lattice, tables=n_tables),
        distinct.schema.toDDL() + ", regions array<bigint>",
    )
    nodes, n_nodes = materialize_with_count(
        hashed.withColumn("node", F.monotonically_increasing_id()), "vectors"
    )

    tile_keys = ["table", "length", "bundle", "asking_piece", "answering_piece"]
    links = (
        _assign_tiles(nodes, n_nodes, lattice)
        .repartition(task_count(vectors.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(
            lambda tile: link_tile(tile, lattice, min_cosine),
            "node bigint, links bigint, root bigint",
        )
    )
    components = _connected_components(nodes, materialize(links, "vector-links"))
    component_id = F.coalesce("component_id", "vec_id")
    return components.attach(rows.select("vec_id", "content"), "left").select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _with_content_hash(vectors: DataFrame) -> DataFrame:
    """Add a ``content`` hash of the label and vector, or null if the row cannot be linked."""
    dtype = dict(vectors.select("embedding").dtypes)["embedding"]
    embedding = F.col("embedding").cast(
        dtype if dtype == "array<float>" else "array<double>"
    )
    rows = vectors.select(
        F.col("vec_id").cast("bigint"),
        F.col("label").cast("string").alias("block"),
        embedding,
    )
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.isnotnull("block") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    hashes = (
        F.xxhash64(F.lit(half), "block", "embedding").alias(half)
        for half in ("high", "low")
    )
    return rows.withColumn("content", F.when(is_valid, F.struct(*hashes)))


def _assign_tiles(nodes: DataFrame, count: int, lattice: LatticeHash) -> DataFrame:
    """Replicate each vector to its tiles as a query (``asks``), candidate (``answers``) or both."""
    exploded = nodes.select(
        "*", F.posexplode("regions").alias("table", "point")
    ).withColumns(
        {
            "rank": F.col("content.high"),
            "length": F.size("embedding"),
            "region": F.xxhash64("block", "table", "point"),
        }
    )
    exploded = exploded.select(*_TILE_COLUMNS, "region")
    region_sizes = exploded.groupBy("region").agg(F.count("*").alias("n_rows"))
    skewed = Groups.store(
        region_sizes.filter(F.col("n_rows") > VECTORS_PER_TILE), "region"
    )

    unskewed = (
        skewed.attach(exploded, "left").filter("n_rows IS NULL")
        if skewed.count
        else exploded
    )
    packed = unskewed.select(
        *_TILE_COLUMNS,
        hash_bucket(count // VECTORS_PER_TILE + 1, "region")
        .cast("bigint")
        .alias("bundle"),
        *(F.lit(0).alias(salt_col) for salt_col in ("asking_piece", "answering_piece")),
        *(F.lit(True).alias(role) for role in ("asks", "answers")),
    )
    if not skewed.count:
        return packed
    return packed.unionByName(
        _split_skewed_bundles(_visits(skewed.attach(exploded), lattice))
    )


def _visits(skewed: DataFrame, lattice: LatticeHash) -> DataFrame:
    """Hash each region's cells into bundles and emit one row per vector and probed bundle.

    ``at_home`` marks the bundle that contains the vector's own cell.
    """
    with_cells = skewed.mapInArrow(
        partial(cell_batches, lattice=lattice),
        skewed.schema.toDDL() + ", cells array<bigint>",
    )
    # Size bundles to be half full on average, so that few exceed the tile size.
    n_bundles = F.ceil(2 * F.col("n_rows") / VECTORS_PER_TILE)
    bundles = F.transform(
        "cells", lambda cell: F.xxhash64("region", hash_bucket(n_bundles, cell))
    )
    probes = F.posexplode(F.array_distinct(bundles)).alias("probe", "bundle")
    return with_cells.select(*_TILE_COLUMNS, probes).withColumn(
        "at_home", F.col("probe") == 0
    )


def _split_skewed_bundles(probes: DataFrame) -> DataFrame:
    """Salt skewed bundles, creating one tile per pair of query salt and candidate salt."""
    bundle_sizes = probes.groupBy("bundle").agg(
        F.count("*").alias("n_rows"), F.count_if("at_home").alias("residents")
    )
    probes = Groups.store(bundle_sizes.filter("residents > 0"), "bundle").attach(probes)
    n_query, n_candidate = (
        F.ceil(F.col(n) / VECTORS_PER_TILE) for n in ("n_rows", "residents")
    )
    query_salt = hash_bucket(n_query, "rank")
    candidate_salt = hash_bucket(n_candidate, "rank")

    def make_tile(query: Column, candidate: Column) -> Column:
        return F.struct(query.alias("asking_piece"), candidate.alias("answering_piece"))

    def list_salts(count: Column) -> Column:
        return F.sequence(F.lit(0), count.cast("int") - 1)

    as_query = F.transform(
        list_salts(n_candidate), lambda salt: make_tile(query_salt, salt)
    )
    as_candidate = F.transform(
        list_salts(n_query), lambda salt: make_tile(salt, candidate_salt)
    )
    tiles = F.when(F.col("at_home"), F.array_union(as_query, as_candidate)).otherwise(
        as_query
    )
    return probes.select("*", F.inline(tiles)).select(
        *_TILE_COLUMNS,
        "bundle",
        "asking_piece",
        "answering_piece",
        (F.col("asking_piece") == query_salt).alias("asks"),
        (F.col("at_home") & (F.col("answering_piece") == candidate_salt)).alias(
            "answers"
        ),
    )


def _connected_components(nodes: DataFrame, links: DataFrame) -> Groups:
    """Compute ``n_links`` and ``component_id`` for each linked or duplicated ``content`` hash."""
    labels = connected_components(links.select("node", "root").toDF("a", "b"))
    linked_nodes = (
        nodes.select("node", "content", "copies", "lowest")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .withColumn("n_links", F.zeroifnull("links") + F.col("copies") - 1)
        .filter("n_links > 0")
        .join(labels, "node", "left")
        .withColumn("label", F.coalesce("label", "node"))
    )
    linked_nodes = materialize(linked_nodes, "linked-vectors")
    components = linked_nodes.groupBy("label").agg(
        F.count("*").alias("n_rows"), F.min("lowest").alias("component_id")
    )
    members = Groups.store(components, "label").attach(linked_nodes)
    members = members.select(
        "content", F.col("copies").alias("n_rows"), "n_links", "component_id"
    )
    return Groups.store(members, "content")
