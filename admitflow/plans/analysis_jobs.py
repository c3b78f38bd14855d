"""Analyses over the stored tables read from a tables folder (one Parquet table per name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from admitflow.operators import analytics, revenue, stats, stays
from admitflow.sources.tables import bill_records, patient_records, read_table


def avg_cost_by_diagnosis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.avg_cost_by_diagnosis(patient_records(spark, tables_dir), bill_records(spark, tables_dir))


def monthly_admission_trends_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.monthly_admission_trends(patient_records(spark, tables_dir))


def top_diagnoses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_diagnoses(patient_records(spark, tables_dir))


def payment_status_breakdown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.payment_status_breakdown(bill_records(spark, tables_dir))


def avg_stay_duration_by_ward_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.avg_stay_duration_by_ward(patient_records(spark, tables_dir))


def high_risk_patients_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.high_risk_patients(patient_records(spark, tables_dir), bill_records(spark, tables_dir))


def revenue_by_insurance_provider_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.revenue_by_insurance_provider(bill_records(spark, tables_dir))


def patients_without_billing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.patients_without_billing(patient_records(spark, tables_dir), bill_records(spark, tables_dir))


def verify_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.verify_load(patient_records(spark, tables_dir), bill_records(spark, tables_dir))


def stay_cost_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.stay_cost_features(patient_records(spark, tables_dir), bill_records(spark, tables_dir))


def correlation_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.correlation_matrix(stay_cost_features_job(spark, tables_dir))


def admissions_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.admissions_trend(patient_records(spark, tables_dir))


def dominant_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.dominant_share(bill_records(spark, tables_dir))


def bill_total_mismatch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.bill_total_mismatch(bill_records(spark, tables_dir))


def negative_stay_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.negative_stay_audit(patient_records(spark, tables_dir))


def monthly_revenue_by_ward_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.monthly_revenue_by_ward(patient_records(spark, tables_dir), bill_records(spark, tables_dir))


def provider_payment_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.provider_payment_mix(bill_records(spark, tables_dir))


def readmissions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stays.readmissions(read_table(spark, tables_dir, "admission_records"))


def ward_daily_census_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stays.ward_daily_census(read_table(spark, tables_dir, "admission_records"))


def stale_pending_bills_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stays.stale_pending_bills(bill_records(spark, tables_dir), patient_records(spark, tables_dir))
