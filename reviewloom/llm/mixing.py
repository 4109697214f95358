"""Mix sources to target weights by hash sampling, using only DataFrame functions and no sort.

Each document gets a sample hash (``lot``) of its id and text. A source's target consists of full
passes over the source plus a remainder, filled by the documents with the lowest hashes. The hash
threshold is found from a histogram of sizes by leading hash bits, refining only the bucket in which
the remainder ends. Because the hashes are deterministic, the sample for a smaller target is always
a subset of the sample for a larger one.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewloom.llm.rows import Groups, document_key, text_or_empty
from reviewloom.operators.numbering import add_row_numbers
from reviewloom.sources.scratch import materialize, materialize_with_metrics

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SAMPLE_HASH_BITS = 60

# Number of additional sample hash bits resolved by each histogram.
BUCKET_BITS = 12


@dataclass(frozen=True)
class Mixture:
    """Configuration for the size and source weights of a data mixture.

    ``weights`` maps sources to weights; unlisted sources are excluded. A sequence is instead
    assigned round-robin to the sources in code point order, nulls last. The total budget,
    ``volume`` times the corpus size, is split by weight. Each source is capped at ``max_passes``
    times its own size, and any shortfall is redistributed among the others.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_passes: int = 1
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.volume < 0 or self.max_passes < 1:
            raise ValueError(
                "Need weights and a volume of at least 0, and at least one pass."
            )


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Null text counts as 0."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))


def plan_mixture(
    docs: DataFrame, mixture: Mixture, size: Column | None = None
) -> DataFrame:
    """Compute how many ``copies`` of each row of ``docs`` the mixture contains.

    Rows have ``doc_id``, ``size`` (``word_count`` by default), their source's ``source_size`` and
    ``target``, ``taken`` (size times copies) and ``source``. A source's sampled size differs from
    its target by at most half a document.

    Null is treated as a regular source. Null and negative sizes count as 0, and a source of size 0
    contributes nothing. Rows with the same id (including null) and text share a sample hash and are
    sampled as one document. Other columns are ignored, and empty input produces empty output. The
    result is deterministic.
    """
    hashed_docs = _materialize_sample_hashes(docs, mixture, size)
    return (
        _compute_sampling_thresholds(hashed_docs, mixture)
        .attach(hashed_docs)
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * _copy_count()).alias("taken"),
            _copy_count().alias("copies"),
            "origin.source",
        )
    )


def mix_sources(
    docs: DataFrame, mixture: Mixture, size: Column | None = None
) -> DataFrame:
    """Build the mixed corpus by replicating each row of ``docs`` according to ``plan_mixture``.

    Copies are numbered from 0 in ``epoch``, which replaces any existing column of that name.
    """
    thresholds = _compute_sampling_thresholds(
        _materialize_sample_hashes(docs, mixture, size), mixture
    )
    rows = docs.drop("epoch").select(
        F.struct("*").alias("row"), _source_key(), _sample_hash(mixture)
    )
    epochs = F.posexplode(F.array_repeat(F.lit(0), _copy_count().cast("int"))).alias(
        "epoch", "unused"
    )
    return thresholds.attach(rows).select("row", epochs).select("row.*", "epoch")


def _source_key() -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _sample_hash(mixture: Mixture) -> Column:
    seeded_hash = F.xxhash64(F.lit(mixture.seed), document_key())
    return F.shiftrightunsigned(seeded_hash, 64 - SAMPLE_HASH_BITS).alias("lot")


def _copy_count() -> Column:
    return F.col("passes") + (F.col("lot") < F.col("threshold")).cast("bigint")


def _materialize_sample_hashes(
    docs: DataFrame, mixture: Mixture, size: Column | None
) -> DataFrame:
    size = F.greatest((word_count() if size is None else size).cast("bigint"), F.lit(0))
    return materialize(
        docs.select("doc_id", _source_key(), _sample_hash(mixture), size.alias("size")),
        "lots",
    )


def _compute_sampling_thresholds(hashed_docs: DataFrame, mixture: Mixture) -> Groups:
    """Compute each source's ``target``, full ``passes`` and hash ``threshold`` for an extra copy.

    While a source is unresolved (``open``), the threshold is the start of its boundary bucket, and
    ``owed`` is the size still to be sampled from that bucket.
    """
    passes = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    remainder = F.col("target") - passes * F.col("source_size")
    initial_state = {
        "passes": passes,
        "owed": remainder,
        "threshold": F.lit(0).cast("bigint"),
        "open": remainder > 0,
    }
    source_sizes = hashed_docs.groupBy("origin").agg(
        F.count("*").alias("n_rows"), F.sum("size").alias("source_size")
    )
    sources = Groups.store(source_sizes, "origin")
    sources = replace(
        sources, table=_with_targets(sources.table, mixture).withColumns(initial_state)
    )

    for shift in range(SAMPLE_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        boundaries = _boundary_buckets(sources.attach(hashed_docs), shift)
        updates = {
            name: F.coalesce(f"next.{name}", name)
            for name in ("owed", "threshold", "open")
        }
        refined = (
            sources.table.join(boundaries, "origin", "left")
            .withColumns(updates)
            .drop("next")
        )
        refined, metrics = materialize_with_metrics(
            refined, "thresholds", open=F.count_if("open")
        )
        sources = replace(sources, table=refined)
        if not metrics["open"]:
            break
    return sources


def _boundary_buckets(hashed_docs: DataFrame, shift: int) -> DataFrame:
    """Compute each unresolved source's ``next`` state from hash buckets of width ``2 ** shift``."""
    bucket = F.shiftright(F.col("lot") - F.col("threshold"), shift)
    histogram = (
        hashed_docs.filter(F.col("open") & bucket.between(0, 2**BUCKET_BITS - 1))
        .groupBy("origin", "owed", "threshold", bucket.alias("bucket"))
        .agg(
            F.sum("size").alias("size"),
            F.min("lot").alias("low"),
            F.max("lot").alias("high"),
        )
    )
    window = Window.partitionBy("origin").orderBy("bucket")
    remainder = F.col("owed") - (F.sum("size").over(window) - F.col("size"))
    boundaries = histogram.withColumn("owed", remainder).filter(
        "owed > 0 AND owed <= size"
    )

    # Include a single-hash bucket unless excluding it would be closer to the target.
    is_splittable = F.col("low") < F.col("high")
    final_threshold = F.col("low") + (2 * F.col("owed") >= F.col("size")).cast("bigint")
    bucket_start = F.col("threshold") + F.shiftleft("bucket", shift)
    threshold = (
        F.when(is_splittable, bucket_start)
        .otherwise(final_threshold)
        .alias("threshold")
    )
    next_state = F.struct("owed", threshold, is_splittable.alias("open"))
    return boundaries.select("origin", next_state.alias("next"))


def _with_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Add a ``target`` size to each materialized source using weighted water-filling."""
    sources = _with_weights(sources, mixture.weights)
    capacity = F.col("source_size").cast("double") * mixture.max_passes
    size_per_weight, n_exhausted = 0.0, -1
    while True:
        is_exhausted = capacity <= F.col("weight") * size_per_weight
        totals = sources.agg(
            F.count_if(is_exhausted).alias("exhausted"),
            F.sum("source_size").alias("size"),
            F.sum(F.when(is_exhausted, capacity).otherwise(0.0)).alias("given"),
            F.sum(F.when(~is_exhausted, F.col("weight"))).alias("weight"),
        ).first()
        if totals.exhausted <= n_exhausted or not totals.weight:
            break
        n_exhausted = totals.exhausted
        size_per_weight = (mixture.volume * totals.size - totals.given) / totals.weight
    return sources.withColumn(
        "target", F.least(capacity, F.col("weight") * size_per_weight)
    ).drop("weight")


def _with_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    source = F.col("origin.source")
    if isinstance(weights, Mapping):
        source_weights = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        names = F.lit(list(source_weights))
        values = F.lit(list(source_weights.values()))
        weight_map = F.map_from_arrays(
            names.cast("array<string>"), values.cast("array<double>")
        )
        weight = F.when(source.isNull(), float(weights.get(None, 0))).otherwise(
            weight_map[source]
        )
        return sources.withColumn("weight", F.zeroifnull(weight))
    numbered = add_row_numbers(sources, [source.asc_nulls_last()], "place")
    weight_index = (F.col("place") % len(weights)).cast("int")
    weight = F.get(F.lit(list(map(float, weights))), weight_index)
    return numbered.withColumn("weight", weight).drop("place")
