"""Aggregations over vectors stored in array columns."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.kernels.geometry import gram_share


def sum_arrays(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Sum the equal-length arrays in ``column`` element-wise for each group."""
    elements = rows.select(*keys, F.posexplode(column).alias("index", "value"))
    totals = elements.groupBy(*keys, "index").agg(F.sum("value").alias("value"))
    sorted_totals = F.sort_array(F.collect_list(F.struct("index", "value")))
    return totals.groupBy(*keys).agg(sorted_totals["value"].alias(column))


def gram_matrix(vectors: DataFrame, column: str, dim: int) -> np.ndarray:
    """Compute the ``dim`` x ``dim`` sum of each vector's outer product with itself."""
    partial_sums = vectors.select(column).mapInArrow(
        gram_share, "index bigint, value double"
    )
    totals = partial_sums.groupBy("index").sum("value").toArrow()
    gram = np.zeros((dim, dim))
    gram.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return gram
