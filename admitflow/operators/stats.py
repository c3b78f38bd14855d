"""Statistics behind the charts of an admissions report, returned as tables rather than drawn.

Correlations use ``regr_*`` aggregates: each pair uses only rows where both values are present, and a
constant column gives null instead of a division error. The trend line is fitted on already-aggregated
months, whose count is bounded by the calendar, not by the data.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admitflow.functions.rounding import round_ratio
from admitflow.operators.analytics import monthly_admission_trends
from admitflow.operators.joins import salted_join

FEATURE_COLUMNS = ("age", "treatment_cost", "medication_cost", "total_amount", "stay_duration")


def stay_cost_features(patients: DataFrame, bills: DataFrame) -> DataFrame:
    """Each bill with its patient's age and length of stay in whole days (null if a date is missing)."""
    people = patients.select(
        "patient_id", "age", F.datediff("discharge_date", "admission_date").alias("stay_duration")
    )
    amounts = bills.where(F.col("patient_id").isNotNull()).select(
        "bill_id", "patient_id", "treatment_cost", "medication_cost", "total_amount"
    )
    return salted_join(amounts, people, "patient_id", "inner").select(
        "bill_id", "patient_id", "age", "treatment_cost", "medication_cost", "total_amount", "stay_duration"
    )


STAY_COST_FEATURES_SQL = """
SELECT b.bill_id, b.patient_id, p.age, b.treatment_cost, b.medication_cost, b.total_amount,
       CAST(p.discharge_date - p.admission_date AS INTEGER) AS stay_duration
FROM bill_records b JOIN patient_records p ON p.patient_id = b.patient_id
"""


def correlation_matrix(features: DataFrame, columns: tuple[str, ...] = FEATURE_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, as (col_a, col_b, corr).

    Each unordered pair is computed once: the rows are turned into one (pair, x, y) row per pair and
    grouped by pair, so four ``regr_*`` aggregates over rows where both values are present do all the
    work (fixed-size state per pair, combined map-side). A pair with fewer than two such rows, or a
    constant column over them, gives null; a defined diagonal is exactly 1.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    long = features.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(k).alias("k"), F.col(b).cast("double").alias("x"), F.col(a).cast("double").alias("y"))
                    for k, (a, b) in enumerate(pairs)
                ]
            )
        ).alias("p")
    ).select("p.*")
    sums = long.groupBy("k").agg(
        F.regr_count("y", "x").alias("n"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
    )
    names_a = F.array(*[F.lit(a) for a, _ in pairs])
    names_b = F.array(*[F.lit(b) for _, b in pairs])
    denom = F.sqrt(F.col("sxx") * F.col("syy"))
    defined = (F.col("n") >= 2) & (denom > 0)
    value = F.when(F.col("col_a") == F.col("col_b"), F.lit(1.0)).otherwise(
        F.least(F.greatest(F.col("sxy") / denom, F.lit(-1.0)), F.lit(1.0))
    )
    # Every pair has its row, also when no bill matches a patient.
    every = features.sparkSession.range(len(pairs)).select(F.col("id").cast("int").alias("k"))
    per_pair = every.join(F.broadcast(sums), "k", "left").select(
        F.element_at(names_a, F.col("k") + 1).alias("col_a"),
        F.element_at(names_b, F.col("k") + 1).alias("col_b"),
        "n", "sxx", "syy", "sxy",
    ).select("col_a", "col_b", F.when(defined, value).alias("corr"))
    mirrored = per_pair.where(F.col("col_a") != F.col("col_b")).select(
        F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "corr"
    )
    return per_pair.unionByName(mirrored)


def _corr_sql(a: str, b: str) -> str:
    if a == b:
        return (
            f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN regr_count(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) >= 2 "
            f"AND regr_sxx(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) > 0 THEN 1.0 END AS corr FROM features"
        )
    return (
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN regr_count(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) >= 2 "
        f"AND regr_sxx(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) * regr_syy(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) > 0 "
        f"THEN greatest(-1.0, least(1.0, regr_sxy(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) / "
        f"sqrt(regr_sxx(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) * regr_syy(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE))))) END AS corr "
        "FROM features"
    )


# Reference SQL (DuckDB): pairwise Pearson correlations over bills matched to patients.
CORRELATION_MATRIX_SQL = (
    f"WITH features AS ({STAY_COST_FEATURES_SQL}) "
    + " UNION ALL ".join(_corr_sql(a, b) for a, b in product(FEATURE_COLUMNS, FEATURE_COLUMNS))
)


def admissions_trend(patients: DataFrame) -> DataFrame:
    """Least-squares line of monthly admissions on month position 0..n-1 (gaps between months ignored).

    The window numbering the months runs over the aggregated months only, one row per calendar month.
    """
    months = monthly_admission_trends(patients).where(F.col("admission_month").isNotNull())
    numbered = months.withColumn("x", (F.row_number().over(Window.orderBy("admission_month")) - 1).cast("int"))
    y, x = F.col("admissions_count").cast("double"), F.col("x").cast("double")
    whole = Window.partitionBy(F.lit(1))
    fitted = numbered.withColumn("_n", F.count(F.lit(1)).over(whole)).withColumn(
        "slope", F.when(F.col("_n") >= 2, F.regr_slope(y, x).over(whole))
    ).withColumn("intercept", F.when(F.col("_n") >= 2, F.regr_intercept(y, x).over(whole)))
    return fitted.select(
        "admission_month",
        F.date_format("admission_month", "MMM yyyy").alias("label"),
        "admissions_count",
        "x",
        "slope",
        "intercept",
        (F.col("intercept") + F.col("slope") * F.col("x")).alias("fitted"),
    ).orderBy("admission_month")


ADMISSIONS_TREND_SQL = """
WITH months AS (
    SELECT CAST(date_trunc('month', admission_date) AS DATE) AS admission_month, count(*) AS admissions_count
    FROM patient_records WHERE admission_date IS NOT NULL GROUP BY 1
), numbered AS (
    SELECT *, CAST(row_number() OVER (ORDER BY admission_month) - 1 AS INTEGER) AS x FROM months
), fit AS (
    SELECT CASE WHEN count(*) >= 2 THEN regr_slope(admissions_count, x) END AS slope,
           CASE WHEN count(*) >= 2 THEN regr_intercept(admissions_count, x) END AS intercept
    FROM numbered
)
SELECT admission_month, strftime(admission_month, '%b %Y') AS label, admissions_count, x, slope, intercept,
       intercept + slope * x AS fitted
FROM numbered, fit
ORDER BY admission_month
"""


def dominant_share(bills: DataFrame, column: str = "payment_status") -> DataFrame:
    """Share of rows per value to one place, with the largest value flagged (smallest value on a tie)."""
    counts = bills.groupBy(column).agg(F.count(F.lit(1)).alias("status_count"))
    total = bills.select(F.count(F.lit(1))).scalar()
    rank = F.row_number().over(Window.orderBy(F.col("status_count").desc(), F.col(column).asc_nulls_last()))
    return counts.select(
        column,
        "status_count",
        round_ratio(F.col("status_count") * 100, total, 1, T.DecimalType(4, 1)).alias("share"),
        (rank == 1).alias("is_largest"),
    )


DOMINANT_SHARE_SQL = """
WITH counts AS (SELECT payment_status, count(*) AS status_count FROM bill_records GROUP BY payment_status),
total AS (SELECT count(*) AS n FROM bill_records)
SELECT payment_status, status_count,
       CAST(((2 * status_count * 1000 + n) // (2 * n)) * 0.1 AS DECIMAL(4,1)) AS share,
       row_number() OVER (ORDER BY status_count DESC, payment_status ASC NULLS LAST) = 1 AS is_largest
FROM counts, total
"""


def bill_total_mismatch(bills: DataFrame) -> DataFrame:
    """Bills whose total differs, exactly in decimals, from treatment plus medication cost."""
    complete = bills.where(
        F.col("treatment_cost").isNotNull() & F.col("medication_cost").isNotNull() & F.col("total_amount").isNotNull()
    )
    difference = (F.col("total_amount") - (F.col("treatment_cost") + F.col("medication_cost"))).cast(T.DecimalType(12, 2))
    return complete.select(
        "bill_id", "treatment_cost", "medication_cost", "total_amount", difference.alias("difference")
    ).where(F.col("difference") != 0)


BILL_TOTAL_MISMATCH_SQL = """
SELECT bill_id, treatment_cost, medication_cost, total_amount,
       CAST(total_amount - (treatment_cost + medication_cost) AS DECIMAL(12,2)) AS difference
FROM bill_records
WHERE treatment_cost IS NOT NULL AND medication_cost IS NOT NULL AND total_amount IS NOT NULL
  AND total_amount <> treatment_cost + medication_cost
"""


def negative_stay_audit(patients: DataFrame) -> DataFrame:
    """Admissions discharged before they were admitted, with the (negative) stay in days."""
    return patients.where(
        F.col("admission_date").isNotNull()
        & F.col("discharge_date").isNotNull()
        & (F.col("discharge_date") < F.col("admission_date"))
    ).select(
        "patient_id", "ward", "admission_date", "discharge_date",
        F.datediff("discharge_date", "admission_date").alias("stay_days"),
    )


NEGATIVE_STAY_AUDIT_SQL = """
SELECT patient_id, ward, admission_date, discharge_date, CAST(discharge_date - admission_date AS INTEGER) AS stay_days
FROM patient_records
WHERE admission_date IS NOT NULL AND discharge_date IS NOT NULL AND discharge_date < admission_date
"""
