"""Approximate statistics from fixed-size sketches, for when exact aggregation is too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewloom.operators.cleaning import PAIR_KEYS
from reviewloom.operators.ids import ENTITY_COLUMNS, explode_by_entity

# 2^14 HyperLogLog registers give a standard error of 0.8%.
REGISTER_BITS = 14
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
PERCENTILE_ACCURACY = 10_000
HEAVY_HITTER_SHARE = 0.005


def approx_summary(valid_reviews: DataFrame) -> DataFrame:
    """Estimate distinct pair, user and product counts in one scan, without shuffling input rows."""
    hashed_keys = {
        "review_count": F.xxhash64(*PAIR_KEYS),
        "user_count": F.xxhash64("user_id"),
        "product_count": F.xxhash64("product_id"),
    }
    estimates = [
        F.hll_sketch_estimate(F.hll_sketch_agg(key, REGISTER_BITS)).alias(name)
        for name, key in hashed_keys.items()
    ]
    return valid_reviews.agg(F.count("*").alias("valid_rows"), *estimates)


def price_quantiles(
    reviews: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate price percentiles for each whole star rating, and overall as ``stars`` 0."""
    stars = F.explode(F.array(F.lit(0), F.floor("score").cast("int")))
    prices = F.percentile_approx(
        "price", [pct / 100 for pct in percentiles], PERCENTILE_ACCURACY
    )
    return (
        reviews.select(stars.alias("stars"), "price")
        .groupBy("stars")
        .agg(F.count("*").alias("review_count"), prices.alias("price"))
        .withColumn("pct", F.lit(list(percentiles)))
        .select("stars", "review_count", F.inline(F.arrays_zip("pct", "price")))
        .select("stars", "pct", "review_count", "price")
    )


def find_heavy_hitters(
    valid_reviews: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the users and products that appear in at least ``min_share`` of the rows, with row counts.

    The first scan keeps ``2 / min_share`` counters per key column, which guarantees no false
    negatives (Karp, Shenker and Papadimitriou, 2003). The second scan counts only those candidates.
    """
    candidates = valid_reviews.freqItems(PAIR_KEYS, min_share / 2).first()
    candidate_columns = [
        F.when(F.col(name).isin(keys), F.col(name)).alias(name)
        for name, keys in zip(PAIR_KEYS, candidates, strict=True)
    ]
    counts = (
        explode_by_entity(valid_reviews.select(candidate_columns))
        .groupBy(*ENTITY_COLUMNS)
        .count()
    )
    total = F.sum("count").over(Window.partitionBy("kind"))
    return (
        counts.withColumn("share", F.col("count") / total)
        .filter(F.col("entity_id").isNotNull() & (F.col("share") >= min_share))
        .select(*ENTITY_COLUMNS, F.col("count").alias("row_count"))
    )
