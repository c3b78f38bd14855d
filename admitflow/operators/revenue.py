"""Revenue views of the stored bills: where in time and in which ward money was billed, and how each
insurer's bills stand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admitflow.functions.rounding import round_ratio


def monthly_revenue_by_ward(patients: DataFrame, bills: DataFrame) -> DataFrame:
    """Billed total and bill count per admission month and ward, over bills matched to a patient.

    Bills have no date of their own, so they are placed at their patient's admission month. Bills are
    first summed per patient (map-side combined, so a patient with millions of bills is one row), then
    joined to the patients and summed per (month, ward). Undated admissions form a null month.
    """
    per_patient = (
        bills.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.sum("total_amount").alias("billed"), F.count(F.lit(1)).alias("bills"))
    )
    return (
        patients.select("patient_id", F.trunc("admission_date", "month").alias("admission_month"), "ward")
        .join(per_patient, "patient_id")
        .groupBy("admission_month", "ward")
        .agg(F.sum("bills").alias("bill_count"), F.sum("billed").cast(T.DecimalType(20, 2)).alias("billed_amount"))
        .orderBy(F.col("admission_month").asc_nulls_last(), F.col("billed_amount").desc_nulls_last(), F.col("ward").asc_nulls_last())
    )


MONTHLY_REVENUE_BY_WARD_SQL = """
SELECT CAST(date_trunc('month', p.admission_date) AS DATE) AS admission_month, p.ward,
       count(*) AS bill_count, CAST(sum(b.total_amount) AS DECIMAL(20,2)) AS billed_amount
FROM bill_records b JOIN patient_records p ON p.patient_id = b.patient_id
GROUP BY 1, 2
ORDER BY admission_month ASC NULLS LAST, billed_amount DESC NULLS LAST, p.ward ASC NULLS LAST
"""


def provider_payment_mix(bills: DataFrame) -> DataFrame:
    """Per insurer: bills and billed total by payment status, and the paid share of the billed total.

    One pass with conditional sums; the paid share is rounded once to 2 places from exact cents.
    """
    status = F.col("payment_status")
    total = F.col("total_amount")
    grouped = bills.groupBy("insurance_provider").agg(
        F.count(F.lit(1)).alias("bill_count"),
        F.sum(total).cast(T.DecimalType(20, 2)).alias("billed_amount"),
        F.coalesce(F.sum(F.when(status == "Paid", total)), F.lit(0)).cast(T.DecimalType(20, 2)).alias("paid_amount"),
        F.coalesce(F.sum(F.when(status == "Pending", total)), F.lit(0)).cast(T.DecimalType(20, 2)).alias("pending_amount"),
        F.coalesce(F.sum(F.when(status == "Insurance Claimed", total)), F.lit(0)).cast(T.DecimalType(20, 2)).alias("claimed_amount"),
    )
    paid_cents = (F.col("paid_amount") * 100).cast(T.DecimalType(38, 0))
    billed_cents = (F.col("billed_amount") * 100).cast(T.DecimalType(38, 0))
    return grouped.withColumn(
        "paid_share", round_ratio(paid_cents * 100, billed_cents, 2, T.DecimalType(5, 2))
    ).orderBy(F.col("billed_amount").desc_nulls_last(), F.col("insurance_provider").asc_nulls_last())


PROVIDER_PAYMENT_MIX_SQL = """
WITH g AS (
    SELECT insurance_provider, count(*) AS bill_count,
           CAST(sum(total_amount) AS DECIMAL(20,2)) AS billed_amount,
           CAST(coalesce(sum(CASE WHEN payment_status = 'Paid' THEN total_amount END), 0) AS DECIMAL(20,2)) AS paid_amount,
           CAST(coalesce(sum(CASE WHEN payment_status = 'Pending' THEN total_amount END), 0) AS DECIMAL(20,2)) AS pending_amount,
           CAST(coalesce(sum(CASE WHEN payment_status = 'Insurance Claimed' THEN total_amount END), 0) AS DECIMAL(20,2)) AS claimed_amount
    FROM bill_records GROUP BY insurance_provider
)
SELECT *, CAST(CASE WHEN billed_amount > 0 THEN
           ((2 * CAST(paid_amount * 100 AS HUGEINT) * 10000 + CAST(billed_amount * 100 AS HUGEINT)) // (2 * CAST(billed_amount * 100 AS HUGEINT))) * 0.01
       END AS DECIMAL(5,2)) AS paid_share
FROM g
ORDER BY billed_amount DESC NULLS LAST, insurance_provider ASC NULLS LAST
"""
