"""Access to the hospital tables held as Parquet files in one folder, one file (or folder) per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

HOSPITAL_TABLES = ("patients_raw", "billing_raw", "patient_records", "bill_records", "purge_requests", "admission_records", "bill_dates")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily scan one table; filters and column selections reach the Parquet reader."""
    return spark.read.parquet(table_path(tables_dir, name))


def patients_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "patients_raw")


def billing_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "billing_raw")


def patient_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "patient_records")


def bill_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bill_records")


def purge_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "purge_requests")
