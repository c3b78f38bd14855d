"""Analyses of stays over all admissions: readmissions, beds in use, bills overdue since a discharge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from admitflow.operators.joins import salted_join


def readmissions(admissions: DataFrame, days: int = 30) -> DataFrame:
    """Per ward: discharges, those followed by another admission of the patient within ``days``, and their patients.

    Admissions are first counted per patient and day, so a patient with very many of them adds at most one
    row per day, and no admission is paired with another.
    """
    day = F.datediff("admission_date", F.lit("1970-01-01").cast("date"))
    out = F.datediff("discharge_date", F.lit("1970-01-01").cast("date"))
    itself = F.coalesce(day.between(out, out + days), F.lit(False)).cast("int")
    left = admissions.where("discharge_date is not null").groupBy("ward", "patient_id", out.alias("day"), itself.alias("itself"))
    left = left.agg(F.count("*").alias("n"))
    known = left.where("patient_id is not null")
    came = admissions.where("patient_id is not null and admission_date is not null").groupBy("patient_id", day.alias("day"))
    events = came.agg(F.count("*").alias("came")).unionByName(known.select("patient_id", "day", F.lit(0).cast("long").alias("came")))
    ahead = W.partitionBy("patient_id").orderBy("day").rangeBetween(0, days)
    after = (
        events.groupBy("patient_id", "day").agg(F.sum("came").alias("came"))
        .select("patient_id", "day", F.sum("came").over(ahead).alias("after"))
    )
    again = F.coalesce(F.col("after") > F.col("itself"), F.lit(False))
    rows = known.join(after, ["patient_id", "day"]).unionByName(
        left.where("patient_id is null").withColumn("after", F.lit(None).cast("long"))
    )
    return rows.groupBy("ward").agg(
        F.sum("n").alias("discharges"),
        F.sum(F.when(again, F.col("n")).otherwise(0)).alias("readmitted_discharges"),
        F.count_distinct(F.when(again, F.col("patient_id"))).alias("readmitted_patients"),
    )


READMISSIONS_SQL = """
WITH d AS (
    SELECT a.ward, a.patient_id, EXISTS (
        SELECT 1 FROM admission_records b
        WHERE b.patient_id = a.patient_id AND b.admission_id <> a.admission_id
          AND b.admission_date BETWEEN a.discharge_date AND a.discharge_date + 30) AS again
    FROM admission_records a WHERE a.discharge_date IS NOT NULL
)
SELECT ward, count(*) AS discharges, count(*) FILTER (WHERE again) AS readmitted_discharges,
       count(DISTINCT patient_id) FILTER (WHERE again) AS readmitted_patients
FROM d GROUP BY ward
"""


def ward_daily_census(admissions: DataFrame) -> DataFrame:
    """Occupied beds per ward and day; a stay takes a bed from its admission up to the day before its discharge.

    Stays become a plus and a minus per ward and day, whose running sum is spread over the days in between.
    """
    stays = admissions.where("discharge_date > admission_date")
    changes = (
        stays.select("ward", F.explode(F.array(
            F.struct(F.col("admission_date").alias("day"), F.lit(1).alias("beds")),
            F.struct(F.col("discharge_date").alias("day"), F.lit(-1).alias("beds")),
        )).alias("c"))
        .groupBy("ward", "c.day").agg(F.sum("c.beds").alias("change"))
    )
    by_day = W.partitionBy("ward").orderBy("day")
    runs = changes.select("ward", "day", F.sum("change").over(by_day).alias("occupied_beds"), F.lead("day").over(by_day).alias("next"))
    days = F.explode(F.sequence("day", F.date_sub("next", 1))).alias("census_date")
    return runs.where("occupied_beds > 0").select("ward", days, "occupied_beds")


WARD_DAILY_CENSUS_SQL = """
SELECT ward, CAST(day AS DATE) AS census_date, count(*) AS occupied_beds
FROM (SELECT ward, unnest(generate_series(admission_date, discharge_date - 1, INTERVAL 1 DAY)) AS day
      FROM admission_records WHERE discharge_date > admission_date)
GROUP BY ward, day
"""


def stale_pending_bills(bills: DataFrame, patients: DataFrame, reference_date: str = "2025-12-31", days: int = 90) -> DataFrame:
    """Pending bills whose patient was discharged more than ``days`` days before the reference date."""
    since = F.datediff(F.lit(reference_date).cast("date"), F.col("discharge_date"))
    left = patients.where(since > days).select("patient_id", "discharge_date", since.alias("days_since_discharge"))
    pending = bills.where("payment_status = 'Pending' and patient_id is not null").select("bill_id", "patient_id", "total_amount")
    return salted_join(pending, left, "patient_id").select(
        "bill_id", "patient_id", "discharge_date", "days_since_discharge", "total_amount"
    )


STALE_PENDING_BILLS_SQL = """
SELECT b.bill_id, b.patient_id, p.discharge_date,
       CAST(DATE '2025-12-31' - p.discharge_date AS INTEGER) AS days_since_discharge, b.total_amount
FROM bill_records b JOIN patient_records p ON p.patient_id = b.patient_id
WHERE b.payment_status = 'Pending' AND DATE '2025-12-31' - p.discharge_date > 90
"""
