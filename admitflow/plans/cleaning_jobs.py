"""Cleaning and data-quality jobs over the raw extracts in a tables folder.

Jobs that must leave files behind (cleaned tables, reports) write under a fresh folder in the shared
checkpoint root and return what they wrote, read back, so the returned table has no long lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitflow.functions.missing import normalize_missing
from admitflow.operators import cleaning, outliers, quality
from admitflow.operators.cleaning import nan_to_null
from admitflow.plans.cleaning import billing_integrity, clean_and_write_both, clean_patients, counters_frame, run_cleaning
from admitflow.schemas import AMOUNT_COLUMNS, BILL_TEXT_COLUMNS, DATE_COLUMNS, PATIENT_TEXT_COLUMNS
from admitflow.session import new_run_dir
from admitflow.sources.tables import billing_raw, patients_raw, table_path


def dedup_exact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.dedup_exact(normalize_missing(patients_raw(spark, tables_dir)))


def impute_median_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.impute_median(billing_raw(spark, tables_dir), list(AMOUNT_COLUMNS))[0]


def impute_median_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.impute_median(billing_raw(spark, tables_dir), list(AMOUNT_COLUMNS), approximate=True)[0]


def impute_flag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.impute_flag(billing_raw(spark, tables_dir), list(BILL_TEXT_COLUMNS))[0]


def impute_mode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = normalize_missing(patients_raw(spark, tables_dir))
    return cleaning.impute_mode(raw, list(PATIENT_TEXT_COLUMNS))[0]


def standardize_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.standardize_dates(nan_to_null(patients_raw(spark, tables_dir)), list(DATE_COLUMNS))


def drop_dateless_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = cleaning.standardize_dates(nan_to_null(patients_raw(spark, tables_dir)), list(DATE_COLUMNS))
    return cleaning.drop_dateless_rows(parsed, list(DATE_COLUMNS))


def iqr_outlier_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outliers.iqr_outlier_stats(billing_raw(spark, tables_dir), list(AMOUNT_COLUMNS))


def iqr_fences_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outliers.iqr_outlier_stats(billing_raw(spark, tables_dir), list(AMOUNT_COLUMNS), approximate=True)


def cap_outliers_iqr_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outliers.cap_outliers_iqr(billing_raw(spark, tables_dir), list(AMOUNT_COLUMNS))[0]


def orphan_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_rows(billing_raw(spark, tables_dir), patients_raw(spark, tables_dir))


def foreign_key_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.foreign_key_check(billing_raw(spark, tables_dir), patients_raw(spark, tables_dir))


def integrity_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.integrity_report(billing_raw(spark, tables_dir), patients_raw(spark, tables_dir))


def orphan_key_count_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.integrity_report(billing_raw(spark, tables_dir), patients_raw(spark, tables_dir), approximate=True)


def primary_key_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.primary_key_check(patients_raw(spark, tables_dir))


def null_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_profile(patients_raw(spark, tables_dir))


def date_format_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.date_format_profile(patients_raw(spark, tables_dir), list(DATE_COLUMNS))


def clean_patients_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw admissions, write them and the step counters, and return the written table."""
    out = new_run_dir(spark, "clean-patients")
    cleaned = clean_patients(patients_raw(spark, tables_dir))
    cleaned.table.write.mode("overwrite").parquet(f"{out}/table")
    cleaned.release()
    counters_frame(spark, "patients", cleaned.counters).write.mode("overwrite").parquet(f"{out}/counters")
    return spark.read.parquet(f"{out}/table")


def clean_billing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw bills, audit them against the cleaned patients, write bills and counters, return the bills."""
    out = new_run_dir(spark, "clean-billing")
    patients, bills = f"{out}/patients", f"{out}/table"
    counters = clean_and_write_both(patients_raw(spark, tables_dir), billing_raw(spark, tables_dir), patients, bills)[1]
    audit = billing_integrity(spark.read.parquet(bills), spark.read.parquet(patients), f"{out}/invalid_patient_ids")
    counters_frame(spark, "billing", counters + audit).write.mode("overwrite").parquet(f"{out}/counters")
    return spark.read.parquet(bills)


def invalid_patient_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every patient id that cleaned bills name but no cleaned patient has, with its number of bills."""
    out = new_run_dir(spark, "invalid-patient-ids")
    clean_and_write_both(patients_raw(spark, tables_dir), billing_raw(spark, tables_dir), f"{out}/patients", f"{out}/billing")
    flagged = quality.flag_orphans(spark.read.parquet(f"{out}/billing"), spark.read.parquet(f"{out}/patients"))
    return quality.orphan_key_counts(flagged)


def cleaning_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole cleaning job over the raw extracts; returns one row per audit counter."""
    out = new_run_dir(spark, "cleaning-run")
    result = run_cleaning(spark, table_path(tables_dir, "patients_raw"), table_path(tables_dir, "billing_raw"), out)
    return result.counters


def cleaning_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning_run_job(spark, tables_dir).where(F.col("dataset") == "billing")


def json_report_sink_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the cleaning job and return its two nested JSON reports, read back from the written files."""
    out = new_run_dir(spark, "cleaning-reports")
    result = run_cleaning(spark, table_path(tables_dir, "patients_raw"), table_path(tables_dir, "billing_raw"), out)
    return spark.read.json([result.patients_report_path, result.billing_report_path])
