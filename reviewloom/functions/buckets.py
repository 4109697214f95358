"""Column expressions for distributing rows across numbered buckets."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_bucket(num_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash keys to a bucket in ``0 .. num_buckets - 1``. Deterministic across task retries."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets)).cast("int")


def signature_bit(key: Column | str) -> Column:
    """Hash a key to one of 64 bits. Two key sets are disjoint if their ORed bits do not overlap."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), hash_bucket(64, key))


def explode_buckets(num_buckets: Column | int) -> Column:
    """Explode each row into one row per bucket in ``0 .. num_buckets - 1``."""
    return F.explode(F.sequence(F.lit(0), F.lit(num_buckets).cast("int") - 1))


def element_of(values: Sequence[int], index: Column) -> Column:
    """Return ``values[index]`` for a short list of integers, such as per-bucket offsets."""
    return F.get(F.from_json(F.lit(json.dumps(list(values))), "array<bigint>"), index)
