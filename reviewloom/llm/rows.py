"""Document keys, group lookups and filters that avoid join skew and unbounded broadcasts."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewloom.sources.scratch import materialize_with_count, materialize_with_metrics

# Maximum number of keys (16 bytes each) to broadcast to avoid shuffling the document text.
MAX_BROADCAST_KEYS = 1_000_000

# Maximum number of rows to broadcast from a group lookup table.
MAX_BROADCAST_GROUPS = 20_000


def document_key() -> Column:
    """Build the composite ``key`` column from ``doc_id`` and a hash of the text.

    The key is never null, and distinguishes documents even when ids are missing or duplicated.
    """
    text_hash = F.xxhash64(F.col("text").cast("string")).alias("text_hash")
    return F.struct(F.col("doc_id").cast("bigint").alias("doc_id"), text_hash).alias(
        "key"
    )


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit("")).alias(
        name
    )


def drop_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Drop rows whose ``document_key`` is a ``key`` in ``excluded_docs``, keeping all columns."""
    keys, count = materialize_with_count(excluded_docs.select("key"), "unwanted")
    return filter_by_key(docs, keys, count, "left_anti")


def filter_by_key(docs: DataFrame, keys: DataFrame, count: int, how: str) -> DataFrame:
    """Semi- or anti-join ``docs`` to ``keys``, which has ``count`` rows and a ``key`` column."""
    keys = (
        F.broadcast(keys) if count <= MAX_BROADCAST_KEYS else keys.hint("shuffle_hash")
    )
    return docs.join(
        keys.select("key").alias("listed"), document_key() == F.col("listed.key"), how
    )


@dataclass(frozen=True)
class Groups:
    """A materialized lookup table for skew-aware joins, with one row per group of a larger table.

    With at most ``limit`` groups, the whole table is broadcast. Otherwise only hot groups, those
    with more than ``1 / limit`` of the rows, are broadcast; there can be at most ``limit`` of them.
    The rest use a shuffle join, which then has no hot keys.
    """

    table: DataFrame
    key: str
    count: int
    n_rows: int
    limit: int

    @classmethod
    def store(cls, groups: DataFrame, key: str, limit: int | None = None) -> "Groups":
        """Materialize ``groups``: one row per non-null ``key``, with its size in ``n_rows``."""
        table, metrics = materialize_with_metrics(
            groups, "groups", count=F.count("*"), n_rows=F.zeroifnull(F.sum("n_rows"))
        )
        return cls(table, key, limit=limit or MAX_BROADCAST_GROUPS, **metrics)

    def attach(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Add the group columns to ``rows`` with an inner or left join."""
        if self.count <= self.limit:
            return rows.join(F.broadcast(self.table), self.key, how)
        is_hot = F.col("n_rows") > self.n_rows / self.limit
        hot_groups = F.broadcast(self.table.filter(is_hot))
        cold_groups = self.table.filter(~is_hot)
        cold_rows = rows.join(hot_groups, self.key, "left_anti")
        return rows.join(hot_groups, self.key).unionByName(
            cold_rows.join(cold_groups, self.key, how)
        )
