"""Build the product catalogue from reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.functions.parsing import normalize_title
from reviewloom.functions.vectors import rounded_score
from reviewloom.operators.numbering import top_n_rows

PRODUCT_DETAILS = ["title", "price", "review_count", "avg_score"]


def first_product_titles(reviews: DataFrame, order_col: str = "seq") -> DataFrame:
    """Return each product's first title, even if it is empty.

    A product's first valid row is never a duplicate, so valid rows need no prior deduplication.
    Aggregating strings requires a sort, so a hash aggregation first reduces the input to one row
    per title variant.
    """
    title_variants = reviews.groupBy("product_id", "title").agg(
        F.min(order_col).alias(order_col)
    )
    title = normalize_title(F.min_by("title", order_col))
    return title_variants.groupBy("product_id").agg(title.alias("title"))


def product_metrics(reviews: DataFrame) -> DataFrame:
    """Compute each product's mean price, review count and mean score."""
    return reviews.groupBy("product_id").agg(
        F.avg("price").alias("price"),
        F.count("*").alias("review_count"),
        F.avg("score").alias("avg_score"),
    )


def product_stats(reviews: DataFrame, titles: DataFrame) -> DataFrame:
    """Build the catalogue by joining each product's title to its metrics.

    Titles account for most of a review's size. Reducing them to one per product directly after the
    scan keeps them out of the shuffle that deduplicates product-user pairs.
    """
    return titles.join(product_metrics(reviews), "product_id")


def merge_product_stats(products: DataFrame, new_stats: DataFrame) -> DataFrame:
    """Merge in the statistics of new reviews, returning only the products in ``new_stats``.

    A product that is already in ``products`` keeps its title.
    """
    existing = products.select("product_id", F.struct(*PRODUCT_DETAILS).alias("old"))
    total_count = F.col("review_count") + F.zeroifnull("old.review_count")

    def weighted_mean(name: str):
        old_sum = F.zeroifnull(F.col(f"old.{name}") * F.col("old.review_count"))
        return ((old_sum + F.col(name) * F.col("review_count")) / total_count).alias(
            name
        )

    return new_stats.join(existing, "product_id", "left").select(
        "product_id",
        F.coalesce("old.title", "title").alias("title"),
        weighted_mean("price"),
        total_count.alias("review_count"),
        weighted_mean("avg_score"),
    )


def top_rated(products: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` products by mean score, then review count, with no minimum count."""
    order = [
        rounded_score(F.col("avg_score")).desc(),
        F.desc("review_count"),
        "product_id",
    ]
    return top_n_rows(products, order, n).select("rank", "product_id", *PRODUCT_DETAILS)


def attribute_conflicts(reviews: DataFrame) -> DataFrame:
    """Return the products whose prepared reviews have conflicting titles or prices."""
    title_variants = reviews.groupBy("product_id", "title").agg(
        F.count("*").alias("uses"), F.min("seq").alias("seq")
    )
    frequency_order = F.when(F.col("title") != "", F.struct(-F.col("uses"), "seq"))
    titles = title_variants.groupBy("product_id").agg(
        F.min_by("title", "seq").alias("title"),
        F.min_by("title", frequency_order).alias("usual_title"),
        F.count("*").alias("title_count"),
    )
    prices = reviews.groupBy("product_id").agg(
        F.count_distinct("price").alias("price_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return titles.join(prices, "product_id").filter(
        "title_count > 1 OR price_count > 1"
    )
