"""Schemas and readers for the input tables, stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reviewloom.sources import filesystem

_RAW_REVIEW_SCHEMA = (
    "product_id string, title string, price string, user_id string, helpfulness string, "
    "score string, review_time bigint"
)

SCHEMAS = {
    "reviews": f"seq bigint, {_RAW_REVIEW_SCHEMA}",
    "review_feed": f"feed_seq bigint, received_at timestamp_ntz, {_RAW_REVIEW_SCHEMA}",
    "review_lines": "line_seq bigint, file_name string, line_text string",
    "user_requests": "request_id bigint, requested_at timestamp_ntz, user_id string, n_results int",
    "product_requests": (
        "request_id bigint, requested_at timestamp_ntz, product_id string, n_results int"
    ),
    "scored_candidates": "user_id string, product_id string, candidate_score double",
    "stop_words": "word string",
}

# Approximate micro-batch size when processing a backlog. Limits the work lost if a stream stops.
MAX_BATCH_BYTES = 256 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Read an input table as a stream of incoming Parquet files."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    if filesystem.is_file(spark, f"{data_dir}/{name}.parquet"):
        # The streaming file source requires a directory or glob, so match a single file by glob.
        return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
    return reader.parquet(f"{data_dir}/{name}.parquet")
