"""Jobs that transform the raw review table into tables for downstream jobs."""

from pyspark.sql import DataFrame, SparkSession

from reviewloom.operators import catalogue, cleaning, ids
from reviewloom.plans import inputs
from reviewloom.sources.tables import read_table


def prepare_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the first valid review for each user-product pair."""
    prepared = inputs.read_prepared_reviews(spark, data_dir).select(
        cleaning.PREPARED_COLUMNS
    )
    return inputs.get_output_store(spark, output).publish("prepared_reviews", prepared)


def validate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a validation status to every raw review so that dropped rows can be audited."""
    return cleaning.classify_reviews(read_table(spark, data_dir, "reviews"))


def user_id_mapping(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a mapping of user ids to zero-based indices, in order of first appearance."""
    mapping = ids.id_mapping(inputs.read_valid_reviews(spark, data_dir), "user")
    return inputs.get_output_store(spark, output).publish("user_ids", mapping)


def product_id_mapping(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a mapping of product ids to zero-based indices, in order of first appearance."""
    mapping = ids.id_mapping(inputs.read_valid_reviews(spark, data_dir), "product")
    return inputs.get_output_store(spark, output).publish("product_ids", mapping)


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sparse matrix of confidence values keyed by user and product index."""
    return ids.build_interaction_matrix(inputs.ratings(spark, data_dir))


def product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's first title, mean price, review count and mean score."""
    return inputs.products(spark, data_dir)


def product_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with conflicting titles or prices, whose catalogue values may be unreliable."""
    return catalogue.attribute_conflicts(inputs.read_prepared_reviews(spark, data_dir))
