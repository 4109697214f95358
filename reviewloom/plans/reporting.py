"""Jobs that compute review statistics, individually or as a full report."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewloom.operators import (
    catalogue,
    cleaning,
    prices,
    ratings,
    sketches,
    statistics,
)
from reviewloom.operators.numbering import add_row_numbers
from reviewloom.plans import inputs
from reviewloom.recommender import Recommender
from reviewloom.session import run_concurrently
from reviewloom.sources.scratch import materialize
from reviewloom.sources.store import Store
from reviewloom.sources.tables import read_table

# Maps each report table to its key column.
REPORT_KEY_COLUMNS = {
    "dataset_summary": "scope",
    "rating_distribution": "position",
    "price_histogram": "bin",
    "price_density": "point",
    "top_products": "product_id",
    "most_active_users": "user_id",
    "price_vs_rating": "product_id",
}


def write_report(store: Store, recommender: Recommender) -> None:
    """Publish all seven report tables in one store version, from the same cleaned reviews."""
    products = recommender.products
    reviews = recommender.ratings
    distribution = prices.PriceDistribution(reviews)
    tables = {
        "dataset_summary": statistics.dataset_summary(reviews),
        "rating_distribution": statistics.rating_distribution(reviews),
        "price_histogram": distribution.histogram(),
        "price_density": distribution.density(),
        "top_products": catalogue.top_rated(products, statistics.LEADERBOARD_ROWS),
        "most_active_users": statistics.most_active(statistics.user_activity(reviews)),
        "price_vs_rating": prices.price_vs_rating(products),
    }
    with store.next_version() as draft:
        run_concurrently(
            store.spark, *(partial(draft.replace, *table) for table in tables.items())
        )


def read_report(store: Store) -> DataFrame:
    """Read a published report in long format: ``section, item, measure, value, title``."""
    tables = {section: store.read(section) for section in REPORT_KEY_COLUMNS}
    tables["dataset_summary"] = tables["dataset_summary"].withColumn(
        "scope", F.lit("all")
    )
    score_counts = tables["rating_distribution"]
    tables["rating_distribution"] = add_row_numbers(
        score_counts, ["score"], "position", start=1
    )

    def unpivot_section(section: str) -> DataFrame:
        table = tables[section]
        key_col = REPORT_KEY_COLUMNS[section]
        measure_cols = [
            name for name in table.columns if name not in (key_col, "title")
        ]
        title = (
            F.col("title") if "title" in table.columns else F.lit(None).cast("string")
        )
        id_cols = [F.col(key_col).cast("string").alias("item"), title.alias("title")]
        wide_table = table.select(
            *id_cols, *(F.col(name).cast("double") for name in measure_cols)
        )
        long_table = wide_table.unpivot(
            ["item", "title"], measure_cols, "measure", "value"
        )
        return long_table.select(
            F.lit(section).alias("section"), "item", "measure", "value", "title"
        )

    return reduce(DataFrame.union, map(unpivot_section, tables))


def statistics_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the full statistics report and return it as a single long-format table."""
    store = inputs.get_output_store(spark, output)
    write_report(store, inputs.build_recommender(spark, data_dir))
    return read_report(store)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews, users and products after cleaning."""
    return statistics.dataset_summary(inputs.read_prepared_reviews(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per score."""
    return statistics.rating_distribution(inputs.read_prepared_reviews(spark, data_dir))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews in 30 equal-width price bins."""
    return prices.PriceDistribution(
        inputs.read_prepared_reviews(spark, data_dir)
    ).histogram()


def price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price density curve to overlay on the histogram."""
    return prices.PriceDistribution(
        inputs.read_prepared_reviews(spark, data_dir)
    ).density()


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-rated products, using the fallback ranking shared by all recommenders."""
    return catalogue.top_rated(
        inputs.products(spark, data_dir), statistics.LEADERBOARD_ROWS
    )


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per user."""
    return statistics.user_activity(inputs.read_prepared_reviews(spark, data_dir))


def most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten users with the most reviews."""
    return statistics.most_active(user_activity(spark, data_dir))


def price_vs_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one point per product for the price vs. rating scatter plot."""
    product_metrics = catalogue.product_metrics(
        inputs.read_prepared_reviews(spark, data_dir)
    )
    return prices.price_vs_rating(materialize(product_metrics, "product-figures"))


def price_rating_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin products into a two-dimensional grid by price and rating."""
    reviews = inputs.ratings(spark, data_dir)
    distribution = prices.PriceDistribution(reviews)
    return prices.price_rating_grid(catalogue.product_metrics(reviews), distribution)


def activity_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of review counts for users and products."""
    return statistics.activity_long_tail(inputs.read_prepared_reviews(spark, data_dir))


def monthly_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each month that has reviews."""
    return statistics.monthly_statistics(inputs.read_prepared_reviews(spark, data_dir))


def trusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product ratings weighted by helpful votes and adjusted for small sample sizes."""
    return ratings.compute_trusted_ratings(
        inputs.read_prepared_reviews(spark, data_dir)
    )


def rating_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each known product for a significant rating shift between its history and the feed."""
    reviews = inputs.ratings(spark, data_dir)
    new_reviews = cleaning.new_reviews(
        read_table(spark, data_dir, "review_feed"), reviews
    )
    return ratings.detect_rating_shifts(reviews, new_reviews)


def approx_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate review, user and product counts without deduplicating the input."""
    return sketches.approx_summary(inputs.read_valid_reviews(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price percentiles, overall and per star rating."""
    return sketches.price_quantiles(inputs.read_prepared_reviews(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users and products that appear in at least 0.5% of valid rows."""
    return sketches.find_heavy_hitters(inputs.read_valid_reviews(spark, data_dir))
