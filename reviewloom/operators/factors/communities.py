"""Partition by community, co-locating users who review the same products, and likewise products.

A vector is replicated to every block that contains one of its reviews. With hash partitioning and
many blocks, that means one copy per review; co-locating a community reduces it to a few. This only
affects performance, never the model. A community too large for one block is hashed across as many
as it needs, so reviews with no community structure are effectively hash-partitioned.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewloom.functions.buckets import element_of, hash_bucket
from reviewloom.kernels import voting
from reviewloom.operators.ids import KINDS, OTHER_KIND
from reviewloom.sources.scratch import materialize

# Number of label propagation rounds, each from products to users and back.
PROPAGATION_ITERATIONS = 4

# Bins and slots per block. Communities are hashed into bins; block capacity is allocated in slots.
SLOTS_PER_BLOCK = 128

_BLOCK_SCHEMA = "block int, keys binary, links binary, routes binary"
_MESSAGE_SCHEMA = "block int, sender int, ballots binary"
_LABEL_SCHEMA = "key bigint, reviews bigint, label bigint"


def assign_blocks(reviews: DataFrame, edges: DataFrame, num_blocks: int) -> DataFrame:
    """Add ``user_home`` and ``product_home`` block ids that spread ``edges`` roughly evenly.

    ``edges`` are the reviews without a hot key. Keys with no edges fall back to hash partitioning.
    """
    num_bins = SLOTS_PER_BLOCK * num_blocks
    labels = _propagate_labels(edges, num_blocks).withColumn(
        "bin", hash_bucket(num_bins, "label")
    )
    bin_sizes = {kind: np.zeros(num_bins, np.int64) for kind in KINDS}
    for kind, bin_id, size in labels.groupBy("kind", "bin").sum("reviews").collect():
        bin_sizes[kind][bin_id] = size
    for kind in KINDS:
        key = f"{kind}_id"
        kind_labels = labels.filter(F.col("kind") == kind)
        assignments = kind_labels.select(
            "key", _bin_pack_blocks(bin_sizes[kind], num_blocks).alias("home")
        )
        joined = reviews.join(
            assignments, _encode_key(key, num_blocks) == F.col("key"), "left"
        )
        home_block = F.coalesce("home", hash_bucket(num_blocks, key)).alias(
            f"{kind}_home"
        )
        reviews = joined.select(*reviews.columns, home_block)
    return materialize(reviews, "placed-reviews")


def _propagate_labels(edges: DataFrame, num_blocks: int) -> DataFrame:
    """Return ``kind``, encoded ``key``, ``reviews`` and ``label`` for every user and product."""
    edge_blocks = {kind: _packed(edges, kind, num_blocks).persist() for kind in KINDS}

    def build_initial_messages(block: pa.Table) -> pa.Table:
        return voting.build_vote_messages(block, voting.select_majority_labels(block))

    def propagate(block: pa.Table, messages: pa.Table) -> pa.Table:
        return voting.build_vote_messages(
            block, voting.select_majority_labels(block, messages)
        )

    def select_labels(block: pa.Table, messages: pa.Table) -> pa.Table:
        return voting.select_majority_labels(block, messages)

    def cogroup_by_block(kind: str, messages: DataFrame):
        incoming = messages.repartitionById(num_blocks, "block")
        return edge_blocks[kind].groupBy("block").cogroup(incoming.groupBy("block"))

    def materialize_labels(kind: str, messages: DataFrame) -> DataFrame:
        labels = materialize(
            cogroup_by_block(kind, messages).applyInArrow(select_labels, _LABEL_SCHEMA),
            "labels",
        )
        return labels.withColumn("kind", F.lit(kind))

    try:
        messages = (
            edge_blocks["product"]
            .groupBy("block")
            .applyInArrow(build_initial_messages, _MESSAGE_SCHEMA)
        )
        for kind in (("user", "product") * PROPAGATION_ITERATIONS)[:-1]:
            messages = cogroup_by_block(kind, messages).applyInArrow(
                propagate, _MESSAGE_SCHEMA
            )
        messages = materialize(messages, "ballots")
        user_labels = materialize_labels(
            "user",
            cogroup_by_block("product", messages).applyInArrow(
                propagate, _MESSAGE_SCHEMA
            ),
        )
        return user_labels.union(materialize_labels("product", messages))
    finally:
        for cached in edge_blocks.values():
            cached.unpersist()


def _packed(edges: DataFrame, kind: str, num_blocks: int) -> DataFrame:
    def pack(block_edges: pa.Table) -> pa.Table:
        return voting.pack_links(block_edges)

    key = f"{kind}_id"
    partner_key = f"{OTHER_KIND[kind]}_id"
    encoded = edges.select(
        hash_bucket(num_blocks, key),
        _encode_key(key, num_blocks),
        _encode_key(partner_key, num_blocks),
    )
    encoded = encoded.toDF("block", "key", "partner").repartitionById(
        num_blocks, "block"
    )
    edge_blocks = encoded.groupBy("block").applyInArrow(pack, _BLOCK_SCHEMA)
    return edge_blocks.repartitionById(num_blocks, "block").sortWithinPartitions(
        "block"
    )


def _encode_key(key: str, num_blocks: int) -> Column:
    """Encode a key as a bigint with its hash bucket in the high bits and its hash in the low bits.

    Collisions are harmless: colliding keys just share a home block.
    """
    block_bits = F.shiftleft(
        hash_bucket(num_blocks, key).cast("bigint"), voting.KEY_BITS
    )
    return block_bits + F.shiftrightunsigned(F.xxhash64(key), 64 - voting.KEY_BITS)


def _bin_pack_blocks(bin_sizes: np.ndarray, num_blocks: int) -> Column:
    """Map ``bin`` and ``key`` to a block, assigning bins largest first to the least-loaded block."""
    order = np.argsort(-bin_sizes, kind="stable")
    num_slots = SLOTS_PER_BLOCK * num_blocks
    end_offsets = np.cumsum(bin_sizes[order]) * num_slots / max(bin_sizes.sum(), 1)
    slot_counts = np.diff(np.rint(end_offsets).astype(np.int64), prepend=0)
    free_slots = np.full(num_blocks, SLOTS_PER_BLOCK)
    slot_to_block = []
    for remaining in slot_counts:
        while remaining:
            block = int(free_slots.argmax())
            allocated = min(remaining, free_slots[block])
            slot_to_block += [block] * allocated
            free_slots[block], remaining = (
                free_slots[block] - allocated,
                remaining - allocated,
            )

    slot_counts, start_offsets = (
        element_of(values[np.argsort(order)].tolist(), F.col("bin"))
        for values in (
            slot_counts.clip(1),
            (np.cumsum(slot_counts) - slot_counts).clip(max=num_slots - 1),
        )
    )
    return element_of(
        slot_to_block, (start_offsets + hash_bucket(slot_counts, "key")).cast("int")
    ).cast("int")
