"""Shared helpers for jobs that read a directory of input tables.

Each job takes a Spark session and ``data_dir``, the directory containing the tables defined in
``sources.tables``, and returns its result. Jobs that write data also take an ``output`` store
location, which defaults to a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from reviewloom.operators import catalogue, cleaning
from reviewloom.recommender import RATING_COLUMNS, Recommender
from reviewloom.sources.scratch import materialize, new_scratch_path
from reviewloom.sources.store import Store
from reviewloom.sources.tables import read_table


def read_valid_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of the review history, including duplicates."""
    return cleaning.valid_reviews(read_table(spark, data_dir, "reviews"))


def read_prepared_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, deduplicated reviews as a lazy DataFrame, for jobs that read them once."""
    return cleaning.prepare_reviews(read_table(spark, data_dir, "reviews"))


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the prepared reviews' rating columns, for jobs that read them repeatedly."""
    return materialize(
        read_prepared_reviews(spark, data_dir).select(RATING_COLUMNS), "ratings"
    )


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product catalogue as a lazy DataFrame, for jobs that read it once."""
    valid_reviews = read_valid_reviews(spark, data_dir)
    return catalogue.product_stats(
        cleaning.deduplicate_pairs(valid_reviews),
        catalogue.first_product_titles(valid_reviews),
    )


def build_recommender(spark: SparkSession, data_dir: str) -> Recommender:
    """Build a recommender from the review history, for jobs that do not use title features."""
    return Recommender.from_raw(read_table(spark, data_dir, "reviews"))


def build_title_recommender(spark: SparkSession, data_dir: str) -> Recommender:
    """Build a recommender from the review history, removing the input stop words from titles."""
    stop_words = read_table(spark, data_dir, "stop_words")
    return Recommender.from_raw(
        read_table(spark, data_dir, "reviews"), stop_words=stop_words
    )


def get_output_store(spark: SparkSession, output: str | None) -> Store:
    """Return the store at ``output``, defaulting to a new store in the scratch directory."""
    return Store(spark, output or new_scratch_path(spark, "output"))
