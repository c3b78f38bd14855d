"""Analyses of bills by the days on which they were issued and settled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from admitflow.operators.joins import salted_join

MONEY = "decimal(20,2)"


def payment_delay_curve(bills: DataFrame, dates: DataFrame, reference_date: str = "2025-12-31") -> DataFrame:
    """Share of each provider's bills still unpaid after so many days, with open bills counted as long as they were seen.

    This is the Kaplan-Meier estimate: a bill still open on the reference date counts as at risk up to its age.
    Bills are summed per provider and day before the running figures, which so hold a row per day at most.
    """
    until = F.lit(reference_date).cast("date")
    issued = dates.where((F.col("issued_on") <= until) & F.coalesce(F.col("settled_on") >= F.col("issued_on"), F.lit(True)))
    paid = F.coalesce(F.col("settled_on") <= until, F.lit(False))
    lasted = F.datediff(F.when(paid, F.col("settled_on")).otherwise(until), "issued_on")
    by_day = (
        bills.select("bill_id", "insurance_provider").join(issued, "bill_id")
        .groupBy("insurance_provider", lasted.alias("days")).agg(F.count("*").alias("bills"), F.count_if(paid).alias("settled"))
    )
    longer = W.partitionBy("insurance_provider").orderBy(F.desc("days"))
    so_far = W.partitionBy("insurance_provider").orderBy("days")
    return by_day.withColumn("at_risk", F.sum("bills").over(longer)).where("settled > 0").select(
        "insurance_provider", "days", "at_risk", "settled",
        F.product(1 - F.col("settled") / F.col("at_risk")).over(so_far).alias("unpaid_share"),
    )


PAYMENT_DELAY_CURVE_SQL = """
WITH b AS (
    SELECT r.insurance_provider, d.issued_on,
           CASE WHEN d.settled_on <= DATE '2025-12-31' THEN d.settled_on END AS paid_on
    FROM bill_records r JOIN bill_dates d ON d.bill_id = r.bill_id
    WHERE d.issued_on <= DATE '2025-12-31' AND (d.settled_on IS NULL OR d.settled_on >= d.issued_on)
), n AS (
    SELECT insurance_provider, CAST(coalesce(paid_on, DATE '2025-12-31') - issued_on AS INTEGER) AS days,
           count(*) AS bills, count(paid_on) AS settled
    FROM b GROUP BY ALL
), r AS (
    SELECT *, CAST(sum(bills) OVER (PARTITION BY insurance_provider ORDER BY days DESC) AS BIGINT) AS at_risk FROM n
)
SELECT insurance_provider, days, at_risk, settled,
       product(1 - settled / at_risk) OVER (PARTITION BY insurance_provider ORDER BY days) AS unpaid_share
FROM r WHERE settled > 0
"""


def admission_costs(admissions: DataFrame, bills: DataFrame, dates: DataFrame) -> DataFrame:
    """Every admission with the number and total of the bills that arose from it.

    A bill belongs to its patient's latest admission up to the day it was issued. Bills and admissions are first
    summed per patient and day, so a patient with very many of them adds one row per day at most.
    """
    issued = bills.where("patient_id is not null").join(dates.where("issued_on is not null").select("bill_id", "issued_on"), "bill_id")
    none = F.lit(None).cast("long")
    days = (
        issued.groupBy("patient_id", F.col("issued_on").alias("day"))
        .agg(F.count("*").alias("n"), F.sum("total_amount").cast(MONEY).alias("billed")).withColumn("admission_id", none)
        .unionByName(
            admissions.where("patient_id is not null and admission_date is not null")
            .groupBy("patient_id", F.col("admission_date").alias("day")).agg(F.max("admission_id").cast("long").alias("admission_id"))
            .withColumns({"n": F.lit(0).cast("long"), "billed": F.lit(None).cast(MONEY)})
        )
        .groupBy("patient_id", "day").agg(F.sum("n").alias("n"), F.sum("billed").alias("billed"), F.max("admission_id").alias("admission_id"))
    )
    latest = F.last("admission_id", ignorenulls=True).over(W.partitionBy("patient_id").orderBy("day"))
    costs = days.select(latest.alias("admission_id"), "n", "billed").where("n > 0 and admission_id is not null")
    costs = costs.groupBy("admission_id").agg(F.sum("n").alias("n"), F.sum("billed").alias("billed"))
    return admissions.join(costs, "admission_id", "left").select(
        "admission_id", "patient_id", "diagnosis", "ward", F.coalesce("n", F.lit(0)).alias("bill_count"),
        F.coalesce("billed", F.lit(0)).cast(MONEY).alias("billed_total"),
    )


def bills_without_admission(admissions: DataFrame, bills: DataFrame, dates: DataFrame) -> DataFrame:
    """The bills that belong to no admission: without a patient or an issue date, or issued before the first one."""
    first = admissions.where("patient_id is not null").groupBy("patient_id").agg(F.min("admission_date").alias("first_admission"))
    dated = bills.join(dates.select("bill_id", "issued_on"), "bill_id", "left")
    placed = F.coalesce(F.col("issued_on") >= F.col("first_admission"), F.lit(False))
    return salted_join(dated, first, "patient_id", "left").where(~placed).select(*bills.columns, "issued_on")


ADMISSION_COSTS_SQL = """
WITH b AS (
    SELECT r.total_amount, (
        SELECT a.admission_id FROM admission_records a
        WHERE a.patient_id = r.patient_id AND a.admission_date <= d.issued_on
        ORDER BY a.admission_date DESC, a.admission_id DESC LIMIT 1) AS admission_id
    FROM bill_records r JOIN bill_dates d ON d.bill_id = r.bill_id
), c AS (SELECT admission_id, count(*) AS n, sum(total_amount) AS billed FROM b GROUP BY admission_id)
SELECT a.admission_id, a.patient_id, a.diagnosis, a.ward, coalesce(c.n, 0) AS bill_count,
       CAST(coalesce(c.billed, 0) AS DECIMAL(20, 2)) AS billed_total
FROM admission_records a LEFT JOIN c ON c.admission_id = a.admission_id
"""


def monthly_balances(counted: DataFrame) -> DataFrame:
    """Opening and closing balance of every month, from bills with ``total_amount``, ``issued_on`` and ``settled_on``."""
    zero = F.lit(0).cast(MONEY)
    amount = F.col("total_amount").cast(MONEY)
    entries = F.array(
        F.struct(F.trunc("issued_on", "month").alias("month"), amount.alias("billed"), zero.alias("settled"), F.lit(1).alias("opened")),
        F.struct(F.trunc("settled_on", "month").alias("month"), zero.alias("billed"), amount.alias("settled"), F.lit(-1).alias("opened")),
    )
    sums = [F.sum(f"e.{name}").alias(name) for name in ("billed", "settled", "opened")]
    found = counted.select(F.explode(entries).alias("e")).where("e.month is not null").groupBy("e.month").agg(*sums)
    span = found.agg(F.min("month").alias("low"), F.max("month").alias("high")).where("low is not null")
    months = span.select(F.explode(F.sequence("low", "high", F.expr("interval 1 month"))).alias("month"))
    # One row per calendar month from here on.
    so_far = W.orderBy("month")
    rows = months.join(found, "month", "left").fillna(0, ["billed", "settled", "opened"])
    closing = F.sum(F.col("billed") - F.col("settled")).over(so_far).cast(MONEY)
    return rows.select("*", closing.alias("closing")).select(
        F.col("month").alias("close_month"), (F.col("closing") - F.col("billed") + F.col("settled")).cast(MONEY).alias("opening_balance"),
        F.col("billed").cast(MONEY).alias("billed"), F.col("settled").cast(MONEY).alias("settled"),
        F.col("closing").alias("closing_balance"), F.sum("opened").over(so_far).alias("open_bills"),
    )


MONTH_END_CLOSE_SQL = """
WITH c AS (
    SELECT r.total_amount, d.issued_on, d.settled_on FROM bill_records r JOIN bill_dates d ON d.bill_id = r.bill_id
    WHERE r.total_amount IS NOT NULL AND d.issued_on IS NOT NULL
), e AS (
    SELECT CAST(date_trunc('month', issued_on) AS DATE) AS m, total_amount AS b, 0 AS s, 1 AS o FROM c
    UNION ALL
    SELECT CAST(date_trunc('month', settled_on) AS DATE), 0, total_amount, -1 FROM c WHERE settled_on IS NOT NULL
), m AS (
    SELECT CAST(unnest(generate_series((SELECT min(m) FROM e), (SELECT max(m) FROM e), INTERVAL 1 MONTH)) AS DATE) AS m
), t AS (
    SELECT m.m, coalesce(sum(b), 0) AS billed, coalesce(sum(s), 0) AS settled, coalesce(sum(o), 0) AS o
    FROM m LEFT JOIN e ON e.m = m.m GROUP BY m.m
)
SELECT m AS close_month, CAST(sum(billed - settled) OVER w - billed + settled AS DECIMAL(20, 2)) AS opening_balance,
       CAST(billed AS DECIMAL(20, 2)) AS billed, CAST(settled AS DECIMAL(20, 2)) AS settled,
       CAST(sum(billed - settled) OVER w AS DECIMAL(20, 2)) AS closing_balance, CAST(sum(o) OVER w AS BIGINT) AS open_bills
FROM t WINDOW w AS (ORDER BY m)
"""
