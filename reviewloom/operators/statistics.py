"""Exact summary statistics for the prepared reviews."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewloom.functions.times import review_month
from reviewloom.operators.ids import ENTITY_COLUMNS, explode_by_entity
from reviewloom.operators.numbering import top_n_rows

LEADERBOARD_ROWS = 10


def dataset_summary(reviews: DataFrame) -> DataFrame:
    """Return one row with the review, user and product counts."""
    return reviews.agg(*_summary_counts())


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """Count reviews per distinct score."""
    return reviews.groupBy("score").agg(F.count("*").alias("review_count"))


def user_activity(reviews: DataFrame) -> DataFrame:
    """Count reviews per user."""
    return reviews.groupBy("user_id").agg(F.count("*").alias("review_count"))


def entity_activity(reviews: DataFrame) -> DataFrame:
    """Count reviews per user and per product."""
    return (
        explode_by_entity(reviews)
        .groupBy(*ENTITY_COLUMNS)
        .agg(F.count("*").alias("review_count"))
    )


def most_active(activity: DataFrame, n: int = LEADERBOARD_ROWS) -> DataFrame:
    """Return the top ``n`` users by ``review_count``, breaking ties by ascending ``user_id``."""
    ranked = top_n_rows(activity, [F.desc("review_count"), "user_id"], n)
    return ranked.select("rank", "user_id", "review_count")


def activity_long_tail(reviews: DataFrame) -> DataFrame:
    """Return the distribution of users and products by review count, with cumulative shares."""
    by_review_count = entity_activity(reviews).groupBy("kind", "review_count")
    # N reviews yield at most sqrt(2 N) distinct counts, so these window partitions stay small.
    kind_window = Window.partitionBy("kind")
    cumulative_window = kind_window.orderBy("review_count")
    key_total = F.sum("key_count")
    review_total = F.sum(F.col("key_count") * F.col("review_count"))
    return by_review_count.agg(F.count("*").alias("key_count")).select(
        "*",
        (key_total.over(cumulative_window) / key_total.over(kind_window)).alias(
            "key_share"
        ),
        (review_total.over(cumulative_window) / review_total.over(kind_window)).alias(
            "review_share"
        ),
    )


def monthly_statistics(reviews: DataFrame) -> DataFrame:
    """Return the summary counts, mean score and mean price for each month of ``review_time``."""
    return reviews.groupBy(
        review_month(F.col("review_time")).alias("review_month")
    ).agg(
        *_summary_counts(),
        F.avg("score").alias("avg_score"),
        F.avg("price").alias("avg_price")
    )


def _summary_counts() -> list[Column]:
    return [
        F.count("*").alias("review_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.count_distinct("product_id").alias("product_count"),
    ]
