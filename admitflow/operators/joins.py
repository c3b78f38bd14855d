"""Joins that stay balanced when one key carries a large share of the rows.

A sort-merge or hash join sends every row of a key to one task, so a patient holding a third of all
bills would make one task do a third of the work. Keys of the probe side that carry more than
``hot_rows`` rows are salted: their probe rows are spread over ``salt_buckets`` sub-keys and the
matching build rows are copied once per sub-key. Each build key must be unique for the copies to add
no duplicate matches, which holds for the patient and key tables these joins use.

Hot keys are found on a seeded sample of the probe side, so finding them shuffles about 1% of the
keys. A key holding a large share of the rows cannot hide from a 1% sample; a key that is missed
only loses the speed-up, never rows. The hot keys, at most (probe rows / hot_rows), are written once, so
both sides of the join see the same ones, and are then broadcast; the join itself is an ordinary
shuffled one that adaptive execution may still turn into a broadcast, or split further, at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitflow.session import checkpoint_root

DEFAULT_HOT_ROWS = 2_000_000
DEFAULT_SALT_BUCKETS = 64
DEFAULT_SAMPLE_FRACTION = 0.01

_SALT = "_salt"
_HOT = "_hot_key"


def hot_keys(
    probe: DataFrame, key: str, hot_rows: int = DEFAULT_HOT_ROWS, sample_fraction: float = DEFAULT_SAMPLE_FRACTION
) -> DataFrame:
    """Keys of ``probe`` estimated to carry more than ``hot_rows`` rows, from a seeded sample."""
    source = probe if sample_fraction >= 1.0 else probe.sample(False, sample_fraction, seed=17)
    return (
        source.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > F.lit(hot_rows * min(sample_fraction, 1.0)))
        .select(key, F.lit(True).alias(_HOT))
    )


def salted_join(
    probe: DataFrame,
    build: DataFrame,
    key: str,
    how: str = "inner",
    hot_rows: int = DEFAULT_HOT_ROWS,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
    sample_fraction: float = DEFAULT_SAMPLE_FRACTION,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """``probe.join(build, key, how)`` for how in inner, left, left_semi, left_anti, with hot keys salted.

    Hot keys are looked up in ``keys_from`` (default: ``probe``); where ``probe`` is itself a join, give its
    input, so that the lookup doesn't run that join. ``build`` must carry each key at most once. Rows with a null key never match, as in SQL, and are
    spread over all tasks, since outer and anti joins keep them. The plan has the same shape whether
    there are many hot keys or none.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type for salting: {how}")
    checkpoint_root(probe.sparkSession)
    hot = F.broadcast(hot_keys(probe if keys_from is None else keys_from, key, hot_rows, sample_fraction).checkpoint())
    spread = F.sequence(F.lit(0), F.lit(salt_buckets - 1))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in probe.columns]), F.lit(salt_buckets))
    salted_probe = probe.join(hot, key, "left").withColumn(
        _SALT, F.when(F.col(_HOT) | F.col(key).isNull(), salt).otherwise(F.lit(0)).cast("int")
    ).drop(_HOT)
    salted_build = (
        build.join(hot, key, "left")
        .withColumn(_SALT, F.explode(F.when(F.col(_HOT), spread).otherwise(F.array(F.lit(0)))))
        .drop(_HOT)
    )
    return salted_probe.join(salted_build, [key, _SALT], how).drop(_SALT)
