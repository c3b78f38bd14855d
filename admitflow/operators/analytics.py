"""The eight fixed analyses over the stored patients and bills.

Each takes the stored tables as DataFrames and returns a small result table with stable column names
and a stated order. Averages and shares are rounded once, from exact sums and counts, with halves
away from zero. Each has its reference SQL (DuckDB, over views named after the stored tables) below it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admitflow.functions.rounding import round_ratio
from admitflow.operators.joins import salted_join

MONEY = T.DecimalType(10, 2)


def _total_rows(df: DataFrame):
    """The row count of ``df`` as a scalar subquery: one extra aggregate, no join, nothing collected."""
    return df.select(F.count(F.lit(1))).scalar()


def avg_cost_by_diagnosis(patients: DataFrame, bills: DataFrame) -> DataFrame:
    """Mean treatment cost and mean total per diagnosis over bills matched to a patient.

    Bills are first summed per patient (combined map-side, so a patient with millions of bills becomes
    one row before any shuffle); only then are they joined to the patients and summed per diagnosis.
    Each bill still weighs once because sums and counts, not means, are carried.
    """
    per_patient = (
        bills.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            F.sum("treatment_cost").alias("treatment_sum"),
            F.count("treatment_cost").alias("treatment_n"),
            F.sum("total_amount").alias("total_sum"),
            F.count("total_amount").alias("total_n"),
        )
    )
    per_diagnosis = (
        patients.select("patient_id", "diagnosis")
        .join(per_patient, "patient_id", "inner")
        .groupBy("diagnosis")
        .agg(
            F.sum("treatment_sum").alias("treatment_sum"),
            F.sum("treatment_n").alias("treatment_n"),
            F.sum("total_sum").alias("total_sum"),
            F.sum("total_n").alias("total_n"),
        )
    )
    return per_diagnosis.select(
        "diagnosis",
        round_ratio(F.col("treatment_sum"), F.col("treatment_n"), 2, MONEY, 2).alias("avg_treatment_cost"),
        round_ratio(F.col("total_sum"), F.col("total_n"), 2, MONEY, 2).alias("avg_total_amount"),
    ).orderBy(F.col("avg_total_amount").desc_nulls_last(), F.col("diagnosis").asc_nulls_last())


AVG_COST_BY_DIAGNOSIS_SQL = """
WITH matched AS (
    SELECT p.diagnosis, b.treatment_cost, b.total_amount
    FROM bill_records b JOIN patient_records p ON p.patient_id = b.patient_id
), sums AS (
    SELECT diagnosis,
           CAST(sum(treatment_cost * 100) AS HUGEINT) AS ts, count(treatment_cost) AS tn,
           CAST(sum(total_amount * 100) AS HUGEINT) AS ms, count(total_amount) AS mn
    FROM matched GROUP BY diagnosis
)
SELECT diagnosis,
       CAST(CASE WHEN tn > 0 THEN sign(ts) * ((2 * abs(ts) + tn) // (2 * tn)) END * 0.01 AS DECIMAL(10,2))
           AS avg_treatment_cost,
       CAST(CASE WHEN mn > 0 THEN sign(ms) * ((2 * abs(ms) + mn) // (2 * mn)) END * 0.01 AS DECIMAL(10,2))
           AS avg_total_amount
FROM sums
ORDER BY avg_total_amount DESC NULLS LAST, diagnosis ASC NULLS LAST
"""


def monthly_admission_trends(patients: DataFrame) -> DataFrame:
    """Admissions per calendar month (first day of month); undated admissions form a null month, last."""
    return (
        patients.groupBy(F.trunc("admission_date", "month").alias("admission_month"))
        .agg(F.count(F.lit(1)).alias("admissions_count"))
        .orderBy(F.col("admission_month").asc_nulls_last())
    )


MONTHLY_ADMISSION_TRENDS_SQL = """
SELECT CAST(date_trunc('month', admission_date) AS DATE) AS admission_month,
       count(*) AS admissions_count
FROM patient_records
GROUP BY 1
ORDER BY 1 ASC NULLS LAST
"""


def top_diagnoses(patients: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent diagnoses and their share of all patients (2 places)."""
    counts = patients.groupBy("diagnosis").agg(F.count(F.lit(1)).alias("diagnosis_count"))
    total = _total_rows(patients)
    order = [F.col("diagnosis_count").desc(), F.col("diagnosis").asc_nulls_last()]
    return (
        counts.orderBy(*order)
        .limit(k)
        .select(
            "diagnosis",
            "diagnosis_count",
            round_ratio(F.col("diagnosis_count") * 100, total, 2, T.DecimalType(5, 2)).alias("percentage"),
        )
        .orderBy(*order)
    )


TOP_DIAGNOSES_SQL = """
WITH counts AS (SELECT diagnosis, count(*) AS diagnosis_count FROM patient_records GROUP BY diagnosis),
total AS (SELECT count(*) AS n FROM patient_records)
SELECT diagnosis, diagnosis_count,
       CAST(((2 * diagnosis_count * 10000 + n) // (2 * n)) * 0.01 AS DECIMAL(5,2)) AS percentage
FROM counts, total
ORDER BY diagnosis_count DESC, diagnosis ASC NULLS LAST
LIMIT 5
"""


def payment_status_breakdown(bills: DataFrame) -> DataFrame:
    """Bills per payment status and their share of all bills (2 places)."""
    counts = bills.groupBy("payment_status").agg(F.count(F.lit(1)).alias("status_count"))
    total = _total_rows(bills)
    return counts.select(
        "payment_status",
        "status_count",
        round_ratio(F.col("status_count") * 100, total, 2, T.DecimalType(5, 2)).alias("percentage"),
    ).orderBy(F.col("status_count").desc(), F.col("payment_status").asc_nulls_last())


PAYMENT_STATUS_BREAKDOWN_SQL = """
WITH counts AS (SELECT payment_status, count(*) AS status_count FROM bill_records GROUP BY payment_status),
total AS (SELECT count(*) AS n FROM bill_records)
SELECT payment_status, status_count,
       CAST(((2 * status_count * 10000 + n) // (2 * n)) * 0.01 AS DECIMAL(5,2)) AS percentage
FROM counts, total
ORDER BY status_count DESC, payment_status ASC NULLS LAST
"""


def avg_stay_duration_by_ward(patients: DataFrame) -> DataFrame:
    """Mean stay in whole days per ward over admissions with both dates; negative stays count."""
    dated = patients.where(F.col("admission_date").isNotNull() & F.col("discharge_date").isNotNull())
    per_ward = dated.groupBy("ward").agg(
        F.sum(F.datediff("discharge_date", "admission_date").cast("long")).alias("days"),
        F.count(F.lit(1)).alias("stays"),
    )
    return per_ward.select(
        "ward", round_ratio(F.col("days"), F.col("stays"), 2, MONEY).alias("avg_stay_days")
    ).orderBy(F.col("avg_stay_days").desc_nulls_last(), F.col("ward").asc_nulls_last())


AVG_STAY_DURATION_BY_WARD_SQL = """
WITH sums AS (
    SELECT ward, CAST(sum(discharge_date - admission_date) AS HUGEINT) AS days, count(*) AS n
    FROM patient_records
    WHERE admission_date IS NOT NULL AND discharge_date IS NOT NULL
    GROUP BY ward
)
SELECT ward, CAST(sign(days) * ((2 * abs(days) * 100 + n) // (2 * n)) * 0.01 AS DECIMAL(10,2)) AS avg_stay_days
FROM sums
ORDER BY avg_stay_days DESC NULLS LAST, ward ASC NULLS LAST
"""


def high_risk_patients(patients: DataFrame, bills: DataFrame, min_age: int = 60, status: str = "Pending") -> DataFrame:
    """Patients strictly older than ``min_age`` paired with each of their bills in ``status``.

    Both sides are filtered before the join; the bill side is salted if one patient carries most bills.
    """
    old = patients.where(F.col("age") > min_age).select("patient_id", "name", "age", "diagnosis")
    pending = bills.where(F.col("payment_status") == status).select("patient_id", "total_amount")
    return (
        salted_join(pending, old, "patient_id", "inner")
        .select("patient_id", "name", "age", "diagnosis", "total_amount")
        .orderBy(F.col("age").desc(), F.col("patient_id").asc(), F.col("total_amount").asc_nulls_last())
    )


HIGH_RISK_PATIENTS_SQL = """
SELECT p.patient_id, p.name, p.age, p.diagnosis, b.total_amount
FROM patient_records p JOIN bill_records b ON p.patient_id = b.patient_id
WHERE p.age > 60 AND b.payment_status = 'Pending'
ORDER BY p.age DESC, p.patient_id, b.total_amount ASC NULLS LAST
"""


def revenue_by_insurance_provider(bills: DataFrame, status: str = "Insurance Claimed") -> DataFrame:
    """Exact sum of totals per provider over bills in ``status``; 'Unknown' and null are ordinary groups."""
    return (
        bills.where(F.col("payment_status") == status)
        .groupBy("insurance_provider")
        .agg(F.sum("total_amount").cast(T.DecimalType(20, 2)).alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("insurance_provider").asc_nulls_last())
    )


REVENUE_BY_INSURANCE_PROVIDER_SQL = """
SELECT insurance_provider, CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue
FROM bill_records
WHERE payment_status = 'Insurance Claimed'
GROUP BY insurance_provider
ORDER BY total_revenue DESC NULLS LAST, insurance_provider ASC NULLS LAST
"""


def patients_without_billing(patients: DataFrame, bills: DataFrame) -> DataFrame:
    """Patients whose id appears on no bill; bills without a patient id match nobody.

    The billed ids are made distinct first (combined map-side), so a heavily billed patient is one row.
    """
    billed = bills.where(F.col("patient_id").isNotNull()).select("patient_id").distinct()
    return patients.join(billed, "patient_id", "left_anti").select("patient_id", "name", "admission_date", "ward")


PATIENTS_WITHOUT_BILLING_SQL = """
SELECT p.patient_id, p.name, p.admission_date, p.ward
FROM patient_records p
WHERE NOT EXISTS (SELECT 1 FROM bill_records b WHERE b.patient_id = p.patient_id)
"""


def verify_load(patients: DataFrame, bills: DataFrame) -> DataFrame:
    """Row count of each stored table, one aggregate per table."""
    return patients.select(F.lit("patients").alias("table_name"), F.count(F.lit(1)).alias("row_count")).unionByName(
        bills.select(F.lit("billing").alias("table_name"), F.count(F.lit(1)).alias("row_count"))
    )


VERIFY_LOAD_SQL = """
SELECT 'patients' AS table_name, count(*) AS row_count FROM patient_records
UNION ALL
SELECT 'billing' AS table_name, count(*) AS row_count FROM bill_records
"""

# The eight fixed analyses run together by the reporting job, by name.
FIXED_QUERIES = (
    "avg_cost_by_diagnosis",
    "monthly_admission_trends",
    "top_diagnoses",
    "payment_status_breakdown",
    "avg_stay_duration_by_ward",
    "high_risk_patients",
    "revenue_by_insurance_provider",
    "patients_without_billing",
)


def fixed_query(name: str, patients: DataFrame, bills: DataFrame) -> DataFrame:
    """Build one of the eight analyses by name over the given stored tables."""
    builders = {
        "avg_cost_by_diagnosis": lambda: avg_cost_by_diagnosis(patients, bills),
        "monthly_admission_trends": lambda: monthly_admission_trends(patients),
        "top_diagnoses": lambda: top_diagnoses(patients),
        "payment_status_breakdown": lambda: payment_status_breakdown(bills),
        "avg_stay_duration_by_ward": lambda: avg_stay_duration_by_ward(patients),
        "high_risk_patients": lambda: high_risk_patients(patients, bills),
        "revenue_by_insurance_provider": lambda: revenue_by_insurance_provider(bills),
        "patients_without_billing": lambda: patients_without_billing(patients, bills),
    }
    return builders[name]()
