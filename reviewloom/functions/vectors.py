"""Arithmetic on scores and on vectors stored as array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_DECIMALS = 9

# Added to upper bounds before pruning so that rounding never drops a tied pair.
BOUND_TOLERANCE = 1e-8


def rounded_score(score: Column) -> Column:
    """Round a score so that floating-point summation order does not affect ties."""
    return F.round(score, SCORE_DECIMALS)


def array_sum(values: Column | str) -> Column:
    """Sum the elements of an array from left to right."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two equal-length arrays in double precision."""
    return array_sum(F.zip_with(left, right, lambda a, b: a.cast("double") * b))


def norm(vector: Column | str) -> Column:
    """Compute the L2 norm of an array."""
    return F.sqrt(dot(vector, vector))


def sparse_dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two sparse vectors stored as term-to-weight maps."""
    return array_sum(
        F.map_values(F.map_zip_with(left, right, lambda _, a, b: F.zeroifnull(a * b)))
    )


def fingerprint(*arrays: Column | str) -> Column:
    """Hash the contents of the arrays into a compact key for equality comparisons."""
    return F.sha2(F.to_json(F.struct(*arrays)), 224)


def pearson(left: Column | str, right: Column | str) -> Column:
    """Aggregate two columns into their rounded Pearson correlation; null if either is constant."""
    has_variance = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    std_product = F.stddev_pop(left) * F.stddev_pop(right)
    return F.when(
        has_variance, rounded_score(F.try_divide(F.covar_pop(left, right), std_product))
    )
