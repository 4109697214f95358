"""Aggregations for the price charts."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewloom.functions.buckets import explode_buckets
from reviewloom.functions.vectors import rounded_score
from reviewloom.sources.scratch import materialize

HISTOGRAM_BINS = 30
DENSITY_POINTS = 200
NEGLIGIBLE_DENSITY = 1e-200
MARKER_SIZES = (20, 200)


class PriceDistribution:
    """Price distribution of the prepared reviews, pre-aggregated to a count per distinct price."""

    def __init__(self, reviews: DataFrame, bins: int = HISTOGRAM_BINS):
        self.bins = bins
        counts = reviews.groupBy("price").agg(F.count("*").alias("review_count"))
        self.counts = materialize(counts, "price-counts")
        price = F.col("price")
        weight = F.col("review_count")
        summary = self.counts.agg(
            F.sum(weight),
            F.min(price),
            F.max(price),
            F.sum(price * weight) / F.sum(weight),
        )
        self.size, self.lowest, self.highest, self.mean = (
            value or 0 for value in summary.first()
        )

    def histogram(self) -> DataFrame:
        """Count reviews in equal-width price bins, including empty bins."""
        start, width = self._binned_range()
        all_bins = self.counts.sparkSession.range(
            0, self.bins if self.size else 0, 1, 1
        )
        zero_counts = all_bins.select(F.col("id").cast("int"), F.lit(0))
        binned = self.counts.select(
            self.bin_of(F.col("price")).alias("bin"), "review_count"
        )
        return (
            binned.union(zero_counts)
            .groupBy("bin")
            .agg(
                (start + F.col("bin") * width / self.bins).alias("lower_edge"),
                (start + (F.col("bin") + 1) * width / self.bins).alias("upper_edge"),
                F.sum("review_count").alias("review_count"),
            )
        )

    def density(self, num_points: int = DENSITY_POINTS) -> DataFrame:
        """Compute a Gaussian kernel density estimate with Scott's bandwidth.

        ``curve`` is the density scaled to the histogram. Returns no rows if all prices are equal.
        """
        width = float(self.highest - self.lowest)
        bandwidth = self._deviation() * self.size**-0.2 if width else math.nan
        point_price = self.lowest + F.col("point") * width / (num_points - 1)
        distance = (point_price - F.col("price")) / bandwidth
        kernel_sum = F.sum(F.col("review_count") * F.exp(-distance * distance / 2))
        density = kernel_sum / (self.size * bandwidth * math.sqrt(2 * math.pi))
        density = F.when(density < NEGLIGIBLE_DENSITY, 0.0).otherwise(density)
        return (
            self.counts.filter(F.lit(width > 0))
            .withColumn("point", explode_buckets(num_points))
            .groupBy("point")
            .agg(density.alias("density"))
            .select(
                "point",
                point_price.alias("price"),
                "density",
                (F.col("density") * self.size * width / self.bins).alias("curve"),
            )
        )

    def bin_of(self, price: Column) -> Column:
        """Return a price's histogram bin, clamping out-of-range prices to the nearest bin."""
        start, width = self._binned_range()
        bin_index = F.floor((price - start) / width * self.bins)
        return F.least(F.greatest(bin_index, F.lit(0)), F.lit(self.bins - 1)).cast(
            "int"
        )

    def _binned_range(self) -> tuple[float, float]:
        if self.lowest < self.highest:
            return self.lowest, self.highest - self.lowest
        start, end = self.lowest - 0.5, self.highest + 0.5
        return start, (end - start) or 1.0

    def _deviation(self) -> float:
        # Scale deviations by the maximum price so that their squares cannot overflow.
        deviation = (F.col("price") - self.mean) / self.highest
        (sum_squares,) = self.counts.agg(
            F.sum(F.col("review_count") * deviation * deviation)
        ).first()
        return self.highest * math.sqrt(sum_squares / (self.size - 1))


def price_vs_rating(products: DataFrame) -> DataFrame:
    """Return a price vs. rating scatter point per materialized product, sized by review count."""
    count_range = products.agg(F.min("review_count"), F.max("review_count")).first()
    min_count, max_count = (count or 0 for count in count_range)
    min_size, max_size = MARKER_SIZES
    size = min_size + (max_size - min_size) * (F.col("review_count") - min_count) / max(
        max_count - min_count, 1
    )
    return products.select(
        "product_id", "price", "avg_score", "review_count", size.alias("marker_size")
    )


def price_rating_grid(products: DataFrame, prices: PriceDistribution) -> DataFrame:
    """Aggregate by price bin and half-star band, for catalogues too large for a scatter plot."""
    return products.groupBy(
        prices.bin_of(rounded_score(F.col("price"))).alias("price_bin"),
        F.floor(rounded_score(F.col("avg_score")) * 2).cast("int").alias("score_band"),
    ).agg(
        F.count("*").alias("product_count"), F.sum("review_count").alias("review_count")
    )
