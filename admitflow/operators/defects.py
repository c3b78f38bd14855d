"""Defect injection: make dirty test input from clean stored tables, at any scale.

Every choice comes from a seeded hash of the row key (and column name), never from row order or a
random generator, so the same seed picks the same rows and cells however the data is split, and a
retried task repeats exactly what the failed one did. Exact counts ("the n lowest hashes") need the n-th lowest
hash, which is found by counting; every row then tells by itself whether it is hit, so no step joins or sorts
the table. Where defects are chained, ``keys`` names the original table: it has the same keys, and choosing from
it spares the earlier steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admitflow.functions.dates import render_date
from admitflow.functions.hashing import seeded_bucket, seeded_hash
from admitflow.operators.order_stats import lowest_values


def lowest_hashed(keys: DataFrame, hashed: Column, n: int) -> Column:
    """Whether a row's hash ``hashed`` is among the n lowest of the rows of ``keys``."""
    cutoff = lowest_values(keys, hashed, [min(n, keys.count())])[0]
    return F.lit(False) if cutoff is None else hashed <= cutoff


def default_count(df: DataFrame, rate: float) -> int:
    """A fixed share of the rows, rounded down."""
    return int(df.count() * rate)


def inject_mixed_dates(df: DataFrame, seed: int, date_columns=("admission_date", "discharge_date"), key: str = "patient_id") -> DataFrame:
    """Render each non-null date as text in yyyy-MM-dd, MM/dd/yyyy or dd-MMM-yy, chosen per cell."""
    return df.select(
        [
            render_date(F.col(c), seeded_bucket(seed, 3, F.col(key), F.lit(c))).alias(c) if c in date_columns else F.col(c)
            for c in df.columns
        ]
    )


def inject_outliers(
    df: DataFrame, seed: int, n: int, columns=("treatment_cost", "medication_cost", "total_amount"),
    factor: int = 10, key: str = "bill_id", keys: DataFrame | None = None,
) -> DataFrame:
    """Multiply the amount columns by ``factor`` on exactly the n bills with the lowest seeded hashes."""
    picked = lowest_hashed(df if keys is None else keys, seeded_hash(seed, F.col(key)), n)
    wide = T.DecimalType(12, 2)
    out = []
    for c in df.columns:
        if c in columns:
            value = F.col(c).cast(wide)
            out.append(F.when(picked, (value * F.lit(factor)).cast(wide)).otherwise(value).alias(c))
        else:
            out.append(F.col(c))
    return df.select(out)


def inject_orphans(
    bills: DataFrame, patients: DataFrame, seed: int, n: int, key: str = "bill_id", ref: str = "patient_id",
    attempts: int = 8,
) -> DataFrame:
    """Point exactly the n bills with the lowest seeded hashes at patient ids (P + 11 digits) that exist
    nowhere in ``patients``. Candidate ids come from hashes; candidates that happen to exist are
    removed by an anti-join and the next attempt is used; a bill without any free candidate raises."""
    picked = bills.select(key).where(lowest_hashed(bills, seeded_hash(seed, F.col(key)), n))
    candidates = picked.select(key, F.explode(F.sequence(F.lit(0), F.lit(attempts - 1))).alias("_try")).withColumn(
        "_new_ref",
        F.concat(F.lit("P"), F.lpad(F.pmod(seeded_hash(seed, F.col(key), F.col("_try")), F.lit(10**11)).cast("string"), 11, "0")),
    )
    existing = patients.select(F.col(ref).alias("_new_ref")).where(F.col("_new_ref").isNotNull()).distinct()
    free = candidates.join(existing, "_new_ref", "left_anti")
    chosen = free.groupBy(key).agg(F.min(F.struct("_try", "_new_ref")).alias("_c")).select(key, F.col("_c._new_ref").alias("_new_ref"))
    taken = F.raise_error(F.lit("no free patient id was found for a bill; allow more attempts")).cast("string")
    chosen = picked.join(chosen, key, "left").select(key, F.coalesce("_new_ref", taken).alias("_new_ref"))
    return bills.join(chosen, key, "left").select(
        [F.coalesce(F.col("_new_ref"), F.col(c)).alias(c) if c == ref else F.col(c) for c in bills.columns]
    )


def inject_nulls(df: DataFrame, seed: int, n: int, key: str, columns: list[str] | None = None, keys: DataFrame | None = None) -> DataFrame:
    """Blank n (row, non-key column) cells; the key never changes.

    The cells drawn are those with the n lowest seeded hashes of key and column name, so the choice does not
    depend on how the data is split. A cell that is null already may be drawn, so at most n cells change.
    """
    targets = [c for c in (columns or df.columns) if c != key]
    hashed = {c: seeded_hash(seed, F.col(key), F.lit(c)) for c in targets}
    if n <= 0 or not targets:
        return df
    cells = (df if keys is None else keys).select(F.explode(F.array(*hashed.values())).alias("cell"))
    cutoff = lowest_values(cells, F.col("cell"), [n])[0]
    drawn = {c: F.lit(True) if cutoff is None else h <= cutoff for c, h in hashed.items()}
    return df.select([F.when(~drawn[c], F.col(c)).alias(c) if c in drawn else F.col(c) for c in df.columns])


def inject_duplicates(df: DataFrame, seed: int, n: int, key: str, keys: DataFrame | None = None) -> DataFrame:
    """Overwrite n target rows with full copies of n other (distinct) source rows; row count unchanged.

    By seeded hash order of the key, ranks 1..n are sources and n+1..2n targets; the output is every
    row that is not a target, plus one more copy of each source.
    """
    if n <= 0:
        return df
    keys = df if keys is None else keys
    if 2 * n > (rows := keys.count()):
        raise ValueError(f"{n} copies need {2 * n} rows; there are {rows}")
    hashed = seeded_hash(seed, F.col(key))
    last_source, last_target = lowest_values(keys, hashed, [n, 2 * n])
    copies = F.when(hashed <= last_source, 2).when(hashed <= last_target, 0).otherwise(1)
    return df.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies))).drop("_copy")
