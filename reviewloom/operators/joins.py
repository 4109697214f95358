"""Join helpers for skewed keys and for inputs of very different sizes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewloom.functions.buckets import explode_buckets, hash_bucket
from reviewloom.session import task_count
from reviewloom.sources.scratch import materialize

ROWS_PER_PIECE = 500

# Lookup joins salt keys with more than ROWS_PER_LOOKUP rows and over 1/HOT_KEY_RARITY of all rows.
ROWS_PER_LOOKUP = 2_000_000
HOT_KEY_RARITY = 100_000


def busy_keys(rows: DataFrame, key: str, max_buckets: float = 1) -> DataFrame:
    """Return keys with over ``max_buckets * ROWS_PER_PIECE`` rows, with the count as ``degree``.

    Callers handle these hot keys without a pairwise join and use ``salted_join`` for the rest.
    """
    degrees = rows.groupBy(key).agg(F.count("*").alias("degree"))
    return materialize(
        degrees.filter(F.col("degree") > max_buckets * ROWS_PER_PIECE), "busy-keys"
    )


def salted_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key``, salting both sides to spread large groups across tasks.

    Adaptive query execution detects skew by input bytes, so it misses a key with a few thousand
    rows per side, even though that key alone produces millions of output rows.
    """
    tagged_keys = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    salt_counts = tagged_keys.groupBy(key).agg(
        F.ceil(F.count_if("is_left") / ROWS_PER_PIECE).alias("left_pieces"),
        F.ceil(F.count_if(~F.col("is_left")) / ROWS_PER_PIECE).alias("right_pieces"),
    )
    hot_keys = materialize(
        salt_counts.filter("left_pieces > 1 OR right_pieces > 1"), "large-groups"
    )
    join_keys = [key, "left_salt", "right_salt"]

    def add_salt(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            rows.join(hot_keys, key, "left")
            .fillna(1, ["left_pieces", "right_pieces"])
            .filter(F.col(f"{other_side}_pieces") > 0)
            .select(
                *rows.columns,
                hash_bucket(F.col(f"{side}_pieces"), *rows.columns).alias(
                    f"{side}_salt"
                ),
                explode_buckets(F.col(f"{other_side}_pieces")).alias(
                    f"{other_side}_salt"
                ),
            )
            .repartition(task_count(rows.sparkSession), *join_keys)
        )

    # Force a sort-merge join: size estimates ignore the replicated rows and could cause a broadcast.
    joined = add_salt(left, "left", "right").join(
        add_salt(right, "right", "left").hint("merge"), join_keys
    )
    return joined.drop("left_salt", "right_salt")


def join_lookup_tables(
    rows: DataFrame, tables: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Inner or left join materialized ``rows`` to lookup ``tables``, each unique on its join key.

    Hot keys are salted and their lookup rows replicated, regardless of the session configuration.
    There are at most ``HOT_KEY_RARITY`` hot keys, so the list is safe to broadcast.
    """
    row_count, joined = rows.count(), rows
    bucket_size = max(ROWS_PER_LOOKUP, row_count // HOT_KEY_RARITY + 1)
    for key, table in tables.items():
        if row_count <= bucket_size:
            joined = joined.join(table, key, how)
            continue
        salt_counts = rows.groupBy(key).agg(
            F.ceil(F.count("*") / bucket_size).alias("_pieces")
        )
        hot_keys = F.broadcast(
            materialize(salt_counts.filter("_pieces > 1"), "hot-keys")
        )
        num_salts = F.coalesce("_pieces", F.lit(1))
        left, right = (
            side.join(hot_keys, key, "left").withColumn("_salt", salt).drop("_pieces")
            for side, salt in (
                (joined, hash_bucket(num_salts, *rows.columns)),
                (table, explode_buckets(num_salts)),
            )
        )
        joined = left.join(right, [key, "_salt"], how).drop("_salt")
    return joined


def semi_join(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose ``keys`` occur in ``wanted``. Either side may have hot keys.

    If Spark can broadcast the distinct keys, ``rows`` is only scanned. Pre-filtering a large table
    this way avoids shuffling all of it in an outer or anti join from a small batch.
    """
    return rows.join(distinct_keys(wanted, keys), list(keys), "left_semi")


def distinct_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct ``keys``, for use just before or after a join on them; see ``packed_key``."""
    return rows.select(packed_key(keys)).distinct().select("packed.*")


def packed_key(keys: Sequence[str]) -> Column:
    """Wrap ``keys`` in a struct named ``packed``, for grouping next to a join on the same keys.

    This gives the aggregation its own shuffle. Adaptive query execution cannot split a hot key in
    a join that shares its partitioning with an aggregation.
    """
    return F.struct(*keys).alias("packed")
