"""Seeded, partition-independent choices of rows and cells.

A choice depends only on the seed and the row's key, so the same seed picks the same rows however the
data is split or ordered, on any number of executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, *parts: Column) -> Column:
    """A 64-bit hash of the seed and the given columns."""
    return F.xxhash64(F.lit(int(seed)), *parts)


def seeded_bucket(seed: int, buckets: int, *parts: Column) -> Column:
    """A bucket in [0, buckets) drawn from the seeded hash."""
    return F.pmod(seeded_hash(seed, *parts), F.lit(buckets)).cast("int")
