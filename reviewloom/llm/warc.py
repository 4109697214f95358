"""Write web pages to WARC archives and read them back.

Pages are range-partitioned and sorted by id, one shard per task, and files roll over by compressed
size. Partition bounds come from a hash sample, and headers and digests from the content, so output
is byte-identical across clusters and task retries. Each file gets its final name only once it is
complete, and an archive is committed only once the manifest listing its files exists.
"""

import json
import math
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reviewloom.llm.kernels import archive
from reviewloom.llm.kernels.archive import WarcSettings
from reviewloom.llm.rows import Groups
from reviewloom.operators.joins import salted_join
from reviewloom.sources import filesystem
from reviewloom.sources.scratch import materialize, materialize_with_metrics

MANIFEST = "manifest"

SAMPLE_PER_SHARD = 20

# Approximate header overhead per record.
HEADER_BYTES = 500


def write_warc(
    pages: DataFrame, location: str, settings: WarcSettings = WarcSettings()
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id, url, html``) and return the manifest.

    The payload is the UTF-8 encoded HTML. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest id becomes a response record, and the others become
    revisit records that refer to it.

    Null ``html`` is treated as empty, and null ids sort first. URLs that are null or invalid in a
    header are replaced or escaped there and restored on read. A shared payload is stored only once,
    even for duplicate rows or ids. Other columns are ignored. Empty input yields an empty manifest.

    Executors must be able to access ``location`` through PyArrow. An existing archive is never
    overwritten, but a run that stopped before committing its manifest can be retried.
    """
    spark = pages.sparkSession
    location = filesystem.qualify_path(spark, location)
    with filesystem.drafted(spark, f"{location}/{MANIFEST}") as staging_path:
        write_fn = partial(archive.write_shards, location=location, settings=settings)
        files = _sorted_shards(pages, settings).mapInArrow(
            write_fn, from_arrow_schema(archive.FILE_SCHEMA)
        )
        files.write.json(staging_path)
    return read_manifest(spark, location)


def read_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Return an archive's files with their ``bytes``, ``sha256``, ``records`` and page id range."""
    return spark.read.schema(from_arrow_schema(archive.FILE_SCHEMA)).json(
        f"{location}/{MANIFEST}"
    )


def read_warc(
    spark: SparkSession, location: str, with_payload: bool = True
) -> DataFrame:
    """Read an archive as one row per record. A digest mismatch or missing record fails the job.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) describe the full payload, even for revisit
    records. A revisit has no ``payload`` and references its response through ``refers_to`` (the
    page id) and ``refers_to_record`` (the record id).
    """
    location = filesystem.qualify_path(spark, location)
    files = read_manifest(spark, location).select("file", "records")
    read_fn = partial(archive.read_files, location=location, with_payload=with_payload)
    partitioned_files = files.repartitionByRange(max(files.count(), 1), "file")
    return partitioned_files.mapInArrow(
        read_fn, from_arrow_schema(archive.RECORD_SCHEMA)
    )


def restore_pages(spark: SparkSession, location: str) -> DataFrame:
    """Return the ``page_id``, ``url`` and ``html`` of every archived page, resolving revisits."""
    records = materialize(read_warc(spark, location), "records")
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").drop("payload")
    payloads = responses.select(F.col("record_id").alias("refers_to_record"), "payload")
    pages = responses.unionByName(salted_join(revisits, payloads, "refers_to_record"))
    return pages.select("page_id", "url", F.col("payload").cast("string").alias("html"))


def _sorted_shards(pages: DataFrame, settings: WarcSettings) -> DataFrame:
    """Range-partition and sort pages, with ``holder`` set to the page storing a shared payload."""
    pages = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        F.coalesce(F.col("html").cast("string"), F.lit(""))
        .cast("binary")
        .alias("payload"),
    ).withColumns(
        {
            "size": F.length("payload"),
            "content": F.unhex(F.sha2("payload", 256)),
            "place": F.struct("page_id", F.xxhash64("url", "payload").alias("tie")),
        }
    )
    record_bytes = F.col("size") + HEADER_BYTES
    metadata, metrics = materialize_with_metrics(
        pages.drop("payload"), "payloads", bytes=F.zeroifnull(F.sum(record_bytes))
    )
    canonical_pages = (
        metadata.where(F.col("size") >= settings.min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.count("*").alias("n_rows"),
            F.max(F.struct("page_id", "url")).alias("holder"),
        )
        .where("n_rows > 1")
    )

    num_shards = max(
        settings.min_shards, math.ceil(metrics["bytes"] / settings.shard_bytes)
    )
    bytes_per_sample = max(1, metrics["bytes"] // (num_shards * SAMPLE_PER_SHARD))
    sampled = metadata.where(
        F.pmod(F.xxhash64("place"), F.lit(bytes_per_sample)) < record_bytes
    )
    sample = sorted(set(sampled.select("place.*").collect()), key=_nulls_first_key)
    bounds = [
        sample[i]
        for i in sorted(
            {len(sample) * k // num_shards for k in range(num_shards)} - {0}
        )
    ]

    return (
        Groups.store(canonical_pages, "content")
        .attach(pages, "left")
        .select(
            _range_partition_id("place", bounds).alias("shard"),
            "place",
            "url",
            "payload",
            "holder",
        )
        .repartitionById(len(bounds) + 1, "shard")
        .sortWithinPartitions("shard", "place.page_id", "place.tie")
        .select("shard", "place.page_id", "url", "payload", "holder")
    )


def _nulls_first_key(place) -> tuple:
    return place.page_id is not None, place.page_id or 0, place.tie


def _range_partition_id(place: str, bounds: list) -> Column:
    """Count the sorted ``bounds`` at or below the sort key ``place``, using binary search."""
    bounds_json = json.dumps([bound.asDict() for bound in bounds])
    bounds_array = F.from_json(
        F.lit(bounds_json), "array<struct<page_id: bigint, tie: bigint>>"
    )
    steps = F.lit([2**power for power in range(len(bounds).bit_length(), -1, -1)])

    def advance(acc: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, acc + step - 1) <= F.col(place), acc + step
        ).otherwise(acc)

    return F.aggregate(steps, F.lit(0), advance)
