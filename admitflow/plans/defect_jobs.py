"""Dirty test input made from the stored tables, and the jobs that build it.

Default counts follow the defect rates of real extracts: 4% orphan bills, 3% outlier bills, blanks in
4% of rows, 3% copied rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from admitflow.operators import defects
from admitflow.session import new_run_dir
from admitflow.sources.csv import write_csv
from admitflow.sources.tables import bill_records, patient_records

DEFAULT_SEED = 42
ORPHAN_RATE = 0.04
OUTLIER_RATE = 0.03
NULL_RATE = 0.04
DUPLICATE_RATE = 0.03


def step_seed(seed: int, step: int) -> int:
    """A separate seed per defect step, so the rows hit by one defect are unrelated to another's."""
    return seed * 1000 + step


def dirty_patients(patients: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Mixed date texts, then blanks, then copies (copies last, as in real extracts)."""
    n_rows = patients.count()
    out = defects.inject_mixed_dates(patients, step_seed(seed, 1))
    out = defects.inject_nulls(out, step_seed(seed, 2), int(n_rows * NULL_RATE), "patient_id", keys=patients)
    return defects.inject_duplicates(out, step_seed(seed, 3), int(n_rows * DUPLICATE_RATE), "patient_id", patients)


def dirty_bills(bills: DataFrame, patients: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Orphans, outliers, blanks in any non-key column, then copies."""
    n_rows = bills.count()
    out = defects.inject_orphans(bills, patients, step_seed(seed, 4), int(n_rows * ORPHAN_RATE))
    out = defects.inject_outliers(out, step_seed(seed, 5), int(n_rows * OUTLIER_RATE), keys=bills)
    out = defects.inject_nulls(out, step_seed(seed, 6), int(n_rows * NULL_RATE), "bill_id", keys=bills)
    return defects.inject_duplicates(out, step_seed(seed, 7), int(n_rows * DUPLICATE_RATE), "bill_id", bills)


def build_raw_extracts(spark: SparkSession, patients: DataFrame, bills: DataFrame, out_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Write dirty patients and dirty bills as header CSV under ``out_dir``; return the dirty bills."""
    out = out_dir.rstrip("/")
    write_csv(dirty_patients(patients, seed), f"{out}/patients_raw")
    bills_dirty = dirty_bills(bills, patients, seed)
    bills_dirty.write.mode("overwrite").parquet(f"{out}/billing_raw_parquet")
    written = spark.read.parquet(f"{out}/billing_raw_parquet")
    write_csv(written, f"{out}/billing_raw")
    return written


def inject_mixed_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return defects.inject_mixed_dates(patient_records(spark, tables_dir), DEFAULT_SEED)


def inject_orphans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    bills = bill_records(spark, tables_dir)
    return defects.inject_orphans(bills, patient_records(spark, tables_dir), DEFAULT_SEED, defects.default_count(bills, ORPHAN_RATE))


def inject_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    bills = bill_records(spark, tables_dir)
    return defects.inject_outliers(bills, DEFAULT_SEED, defects.default_count(bills, OUTLIER_RATE))


def inject_nulls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    patients = patient_records(spark, tables_dir)
    return defects.inject_nulls(patients, DEFAULT_SEED, defects.default_count(patients, NULL_RATE), "patient_id")


def inject_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    patients = patient_records(spark, tables_dir)
    return defects.inject_duplicates(patients, DEFAULT_SEED, defects.default_count(patients, DUPLICATE_RATE), "patient_id")


def raw_extract_build_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "raw-extracts")
    return build_raw_extracts(spark, patient_records(spark, tables_dir), bill_records(spark, tables_dir), out)
