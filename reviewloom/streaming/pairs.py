"""Track the earliest review per product-user pair in a stream without rescanning past batches.

Spark's state store holds the earliest review seen for each pair. Each micro-batch emits only state
changes, which the consumer appends to a changelog. The changelog is read only when a late review
supersedes one already counted, and only as far back as the batch that counted it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.operators.cleaning import PAIR_KEYS, deduplicate_pairs
from reviewloom.operators.joins import semi_join
from reviewloom.sources.store import Draft, Store


def track_earliest_per_pair(valid_reviews: DataFrame, order_col: str) -> DataFrame:
    """Return an update-mode stream of the rows with the lowest ``order_col`` so far per pair.

    Nulls sort first. ``counted_at`` is the timestamp of the row's micro-batch, which Spark
    preserves on replay. If the row supersedes another, ``known_since`` is the timestamp of the
    batch in which the pair first appeared.
    """
    batch_time = F.unix_millis(F.current_timestamp())
    value_cols = [
        name for name in valid_reviews.columns if name not in (*PAIR_KEYS, order_col)
    ]
    first_seen = F.min("counted_at")
    last_seen = F.max("counted_at")
    return (
        valid_reviews.withColumn("counted_at", batch_time)
        .groupBy(*PAIR_KEYS)
        .agg(
            F.min(F.struct(order_col, "counted_at", *value_cols)).alias("first"),
            F.when(first_seen < last_seen, first_seen).alias("known_since"),
        )
        .select(*PAIR_KEYS, "first.*", "known_since")
        .filter(F.col("counted_at") == batch_time)
    )


def log_changes(
    draft: Draft, log_table: str, changes: DataFrame, order_col: str
) -> DataFrame:
    """Log a ``track_earliest_per_pair`` batch; return it (``sign`` 1) plus retractions (-1)."""
    retractions = get_superseded_records(
        draft, log_table, changes, order_col
    ).withColumn("sign", F.lit(-1))
    return (
        draft.append(log_table, changes)
        .withColumn("sign", F.lit(1))
        .unionByName(retractions)
    )


def get_superseded_records(
    store: Store, log_table: str, changes: DataFrame, order_col: str
) -> DataFrame:
    """Return the changelog rows superseded by a new ``track_earliest_per_pair`` batch."""
    replacements = changes.filter("known_since IS NOT NULL")
    (min_known_since,) = replacements.agg(F.min("known_since")).first()
    if min_known_since is None:
        return changes.limit(0)
    recent_changes = store.read(log_table).filter(
        F.col("counted_at") >= min_known_since
    )
    return deduplicate_pairs(
        semi_join(recent_changes, replacements, PAIR_KEYS), order_col
    )
