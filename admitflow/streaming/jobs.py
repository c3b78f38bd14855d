"""Streaming jobs replayed over the tables of a tables folder, each table arriving as a file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from admitflow.session import new_run_dir
from admitflow.sources.tables import patients_raw, table_path
from admitflow.streaming import billing_accept, patients_clean, running_counts
from admitflow.streaming.common import StreamRun


def _run(spark: SparkSession, purpose: str) -> StreamRun:
    base = new_run_dir(spark, purpose)
    return StreamRun(f"{base}/out", f"{base}/checkpoint")


def billing_stream_accept_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, "billing-stream")
    billing_accept.accept_bills_stream(spark, table_path(tables_dir, "billing_raw"), patients_raw(spark, tables_dir), run)
    return billing_accept.accepted_bills(spark, run)


def admissions_stream_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, "admissions-stream")
    running_counts.monthly_admissions_stream(spark, table_path(tables_dir, "patient_records"), run)
    return running_counts.monthly_admissions(spark, run)


def payment_status_stream_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, "status-stream")
    running_counts.payment_status_stream(spark, table_path(tables_dir, "bill_records"), run)
    return running_counts.payment_status_counts(spark, run)


def patients_stream_clean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, "patients-stream")
    patients_clean.clean_patients_stream(spark, table_path(tables_dir, "patients_raw"), run)
    return patients_clean.cleaned_patients(spark, run)
