"""Jobs that run each operator with production settings on a directory of ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from reviewloom.llm import (
    chat,
    decontamination,
    embeddings,
    extraction,
    licenses,
    mixing,
    quality,
    simhash,
    tokens,
    warc,
)
from reviewloom.sources.scratch import new_scratch_path

MIXTURE = mixing.Mixture(weights=(5, 2, 1), volume=1.5, max_passes=2)

# Documents have no URL, so use the source as the host and the language as the path.
DOCUMENT_SITE = {"host": "source", "path": "lang"}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses mentioned in each document."""
    return licenses.scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contaminated document paired with the benchmark item it contains."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, items)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extraction.extract_articles(read_corpus_table(spark, data_dir, "pages"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    return simhash.simhash_groups(read_corpus_table(spark, data_dir, "documents"))


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the web pages to a WARC archive, then read back and return its records."""
    output = output or new_scratch_path(spark, "archive")
    warc.write_warc(read_corpus_table(spark, data_dir, "pages"), output)
    return warc.read_warc(spark, output, with_payload=False).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "file",
    )


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each conversation's turns and render it as training text."""
    return chat.format_chats(read_corpus_table(spark, data_dir, "conversations"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the labelled documents and predict every document's quality probability."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = quality.fit_quality_model(docs, labels)
    return quality.score_quality(docs, model, **DOCUMENT_SITE).drop("key")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mixture."""
    return mixing.plan_mixture(read_corpus_table(spark, data_dir, "documents"), MIXTURE)


def token_counts(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Count each document's tokens, in total and per line."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return tokens.count_tokens(docs, tokens.Vocabulary.read(rank_file))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors within each label."""
    return embeddings.embedding_groups(read_corpus_table(spark, data_dir, "embeddings"))
