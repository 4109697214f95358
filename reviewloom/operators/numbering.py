"""Number and rank rows without shuffling a whole table or a hot key into one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewloom.functions.buckets import element_of, explode_buckets
from reviewloom.sources.scratch import materialize

SortOrder = Sequence[Column | str]

# Largest top-N result that a single task merges from each partition's top rows.
MAX_MERGED_ROWS = 10_000

# Per-key top-N joins use buckets of this many rows, so no task receives all rows of a large key.
ROWS_PER_RUN = 64


def add_row_numbers(
    rows: DataFrame, order: SortOrder, name: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers from ``start`` as column ``name``. ``order`` must have no ties.

    Rows are range-partitioned, sorted and materialized with an increasing ID. Only each partition's
    first ID and row count are collected, to compute the offsets that turn IDs into row numbers.
    """
    partitioned = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    id_columns = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    partitioned = materialize(partitioned.withColumns(id_columns), "sorted")
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_place"), F.count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1]["_range"] + 1 if partition_stats else 0)
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = start - first_id
        start += row_count
    row_number = F.col("_place") + element_of(offsets, F.col("_range"))
    return partitioned.select(*rows.columns, row_number.alias(name))


def add_group_row_numbers(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, name: str
) -> DataFrame:
    """Add column ``name`` with the 1-based row number within each group of non-null ``keys``.

    This is a skew-safe ``row_number``, since a large group spans several range partitions.
    """
    numbered = add_row_numbers(rows, [*keys, *order], name)
    group_starts = materialize(
        numbered.groupBy(*keys).agg(F.min(name).alias("_first")), "group-starts"
    )
    position = F.col(name) - F.col("_first") + 1
    return numbered.join(group_starts, list(keys)).select(
        *rows.columns, position.alias(name)
    )


def top_n_rows(rows: DataFrame, order: SortOrder, n: int) -> DataFrame:
    """Return the first ``n`` rows in ``order``, with a 1-based ``rank``."""
    if n <= MAX_MERGED_ROWS:
        top_rows = rows.orderBy(*order).limit(max(n, 0))
        return top_rows.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    ranked = add_row_numbers(rows, order, "rank", start=1).filter(F.col("rank") <= n)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, n: int | Column
) -> DataFrame:
    """Return the first ``n`` rows of each group in ``order``, with a 1-based ``rank``.

    If ``n`` is an integer, Spark limits each group before the shuffle, so hot keys are safe. Pass a
    column only when the groups are known to be small.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= n)


def join_top_n(rows: DataFrame, n: Column, ranked: DataFrame, length: int) -> DataFrame:
    """Join each row to the top ``n`` by ``rank`` of ``ranked``, which has at most ``length`` rows.

    The top ranks match every row, so they are broadcast to avoid skew.
    """
    exploded = rows.filter(n >= 1).withColumn(
        "rank", F.explode(F.sequence(F.lit(1), n.cast("int")))
    )
    if length <= MAX_MERGED_ROWS:
        return exploded.join(F.broadcast(ranked), "rank")
    is_top_rank = F.col("rank") <= MAX_MERGED_ROWS
    top_matches = exploded.join(F.broadcast(ranked.filter(is_top_rank)), "rank")
    return top_matches.union(exploded.join(ranked.filter(~is_top_rank), "rank"))


def join_top_n_by_key(
    rows: DataFrame, n: Column, numbered: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each row on ``keys`` to the ``numbered`` rows at ``position`` 1 to ``n`` (``n >= 1``).

    Unlike in ``join_top_n``, ``n`` may be as large as the dataset.
    """
    exploded = rows.withColumn("_run", explode_buckets(F.ceil(n / ROWS_PER_RUN)))
    bucketed = numbered.withColumn(
        "_run", F.floor((F.col("position") - 1) / ROWS_PER_RUN)
    )
    return (
        exploded.join(bucketed, [*keys, "_run"])
        .filter(F.col("position") <= n)
        .drop("_run")
    )
