"""Detect benchmark test items in training documents.

A short item has near-zero Jaccard similarity with a long document that contains it. Items are
therefore partitioned by size, as in LSH Ensemble (Zhu, Nargesian, Pu and Miller, 2016), and each
partition is compared with document windows of matching size, using as many MinHash permutations as
its bounds require. Candidates are then verified on the actual words. Documents are never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.functions.buckets import hash_bucket
from reviewloom.llm.kernels.minhash import ItemIndex
from reviewloom.llm.rows import text_or_empty
from reviewloom.sources.scratch import materialize, materialize_with_metrics

# Items are indexed and sent to executors in blocks of about this size, one corpus scan per block.
BLOCK_BYTES = 48 * 2**20

# Per-item overhead in a block, in addition to the item's text.
SIGNATURE_BYTES = 400


@dataclass(frozen=True)
class MatchSettings:
    """Containment threshold and false-negative rate for matching items to documents.

    A document matches if it contains at least ``min_containment`` of an item's distinct shingles of
    ``shingle_words`` words. A match is missed with probability at most ``miss_rate``, and there are
    no false positives.
    """

    shingle_words: int = 5
    min_containment: float = 0.8
    miss_rate: float = 1e-6

    def __post_init__(self):
        if self.shingle_words < 1 or not (
            0 < self.min_containment <= 1 and 0 < self.miss_rate < 1
        ):
            raise ValueError(
                f"Need at least one word, and shares between 0 and 1: {self}"
            )


def find_contamination(
    docs: DataFrame, items: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return one row per ``doc_id`` and benchmark item (``item_id``, ``text``) that it contains.

    Words are lowercased runs of letters and digits. ``containment`` is the exact fraction of the
    item's shingles that occur anywhere in the document: ``shared_shingles / item_shingles``.

    A text shorter than a shingle counts as one shingle, so such an item only matches a document of
    exactly those words. Null texts and texts without words match nothing. Null ids are preserved.
    Items are deduplicated, but duplicate documents produce duplicate rows. Other columns are
    ignored, and the result is empty if either input is.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty())
    schema = (
        "doc_id bigint, item_id bigint, item_shingles bigint, shared_shingles bigint"
    )
    block_matches = [
        materialize(texts.mapInArrow(partial(ItemIndex.search, index), schema), "leaks")
        for index in _iter_item_indexes(items, settings)
    ]
    containment = F.col("shared_shingles") / F.col("item_shingles")
    return reduce(DataFrame.union, block_matches).withColumn("containment", containment)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` would match, keeping all columns."""
    for block_id, index in enumerate(_iter_item_indexes(items, settings)):
        docs = _drop_matching_docs(
            materialize(docs, "partly-clean") if block_id else docs, index
        )
    return docs


def _drop_matching_docs(docs: DataFrame, index: ItemIndex) -> DataFrame:
    @F.arrow_udf("boolean")
    def contains_item(texts: pa.Array) -> pa.Array:
        return index.flags(texts)

    return docs.filter(~contains_item(text_or_empty()))


def _iter_item_indexes(
    items: DataFrame, settings: MatchSettings
) -> Iterator[ItemIndex]:
    """Deduplicate the items, hash-partition them into blocks and yield an index for each block."""
    items = items.select(F.col("item_id").cast("bigint"), text_or_empty()).distinct()
    total_bytes = F.zeroifnull(F.sum(F.octet_length("text") + SIGNATURE_BYTES))
    items, metrics = materialize_with_metrics(items, "benchmark", bytes=total_bytes)
    num_blocks = max(1, math.ceil(metrics["bytes"] / BLOCK_BYTES))
    for block_id in range(num_blocks):
        block_items = items.filter(
            hash_bucket(num_blocks, "item_id", "text") == block_id
        ).toArrow()
        yield ItemIndex(
            block_items,
            settings.shingle_words,
            settings.min_containment,
            settings.miss_rate,
        )
