"""Interquartile-range fences, outlier counts and capping, exact or approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admitflow.functions.missing import is_missing_number
from admitflow.operators.order_stats import approx_quantiles, exact_quantiles

STATS_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("q1", T.DoubleType()),
        T.StructField("q3", T.DoubleType()),
        T.StructField("lower_fence", T.DoubleType()),
        T.StructField("upper_fence", T.DoubleType()),
        T.StructField("outlier_count", T.LongType()),
    ]
)


def fences_from_quartiles(q1: float | None, q3: float | None, k: float = 1.5) -> tuple:
    """(q1, q3, lower_fence, upper_fence); all None when the column had no values."""
    if q1 is None or q3 is None:
        return (None, None, None, None)
    iqr = q3 - q1
    return (q1, q3, q1 - k * iqr, q3 + k * iqr)


def iqr_fences(
    df: DataFrame,
    columns: list[str],
    approximate: bool = False,
    accuracy: int = 10000,
    k: float = 1.5,
) -> dict[str, tuple]:
    """(q1, q3, lower_fence, upper_fence) per numeric column; all None for a column without values.

    Exact quartiles are interpolated at sorted position p * (n - 1); approximate ones are actual values
    from Spark's quantile sketch, for inputs too large for an exact pass.
    """
    cols = [c for c in columns if c in df.columns and isinstance(df.schema[c].dataType, T.NumericType)]
    if approximate:
        quartiles = approx_quantiles(df, cols, [0.25, 0.75], accuracy)
    else:
        quartiles = exact_quantiles(df, cols, [0.25, 0.75])
    return {c: fences_from_quartiles(*quartiles[c], k) for c in cols}


def _outside(c: str, lo: float, hi: float):
    value = F.col(c).cast("double")
    return ~is_missing_number(value) & ((value < F.lit(lo)) | (value > F.lit(hi)))


def outlier_counts(df: DataFrame, fences: dict[str, tuple]) -> dict[str, int]:
    """Values strictly outside their fences, per column, from one aggregate (NaN never counts)."""
    usable = {c: f for c, f in fences.items() if f[2] is not None}
    counts = {c: 0 for c in fences}
    if usable:
        row = df.agg(*[F.count_if(_outside(c, f[2], f[3])).alias(c) for c, f in usable.items()]).first()
        counts.update({c: int(row[c]) for c in usable})
    return counts


def iqr_outlier_stats(
    df: DataFrame, columns: list[str], approximate: bool = False, accuracy: int = 10000
) -> DataFrame:
    """One row per column: q1, q3, lower_fence, upper_fence and the count of values outside the fences."""
    fences = iqr_fences(df, columns, approximate, accuracy)
    counts = outlier_counts(df, fences)
    rows = [(c, *fences[c], counts[c]) for c in fences]
    return df.sparkSession.createDataFrame(rows, STATS_SCHEMA)


def cap_to_fences(df: DataFrame, fences: dict[str, tuple]) -> DataFrame:
    """Clamp each column to its fences; null and NaN become null, other columns are unchanged.

    Written with ``when`` rather than least/greatest, which would turn a null into the lower fence.
    """
    out = []
    for c in df.columns:
        if c in fences and fences[c][2] is not None:
            lo, hi = fences[c][2], fences[c][3]
            value = F.col(c)
            out.append(
                F.when(is_missing_number(value), F.lit(None).cast(df.schema[c].dataType))
                .when(value < F.lit(lo), F.lit(lo).cast(df.schema[c].dataType))
                .when(value > F.lit(hi), F.lit(hi).cast(df.schema[c].dataType))
                .otherwise(value)
                .alias(c)
            )
        elif c in fences:
            out.append(F.when(~is_missing_number(F.col(c)), F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(out)


def cap_outliers_iqr(df: DataFrame, columns: list[str]) -> tuple[DataFrame, dict[str, int]]:
    """Clamp each listed numeric column to its own exact IQR fences; no row is removed.

    Returns the capped table and the number of values capped per column. A missing or non-numeric
    column is left alone with a count of 0.
    """
    fences = iqr_fences(df, columns)
    counts = outlier_counts(df, fences)
    for c in columns:
        counts.setdefault(c, 0)
    return cap_to_fences(df, fences), counts


def _iqr_sql(col: str) -> str:
    v = f"CASE WHEN CAST({col} AS VARCHAR) IN ('nan', '-nan', 'NaN') THEN NULL ELSE {col} END"
    return f"""SELECT '{col}' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
        (SELECT count(*) FROM billing_raw WHERE {v} < q1 - 1.5 * (q3 - q1) OR {v} > q3 + 1.5 * (q3 - q1)) AS outlier_count
    FROM (SELECT quantile_cont({v}, 0.25) AS q1, quantile_cont({v}, 0.75) AS q3 FROM billing_raw)"""


# Reference SQL (DuckDB): exact interpolated quartiles, fences and outlier counts per amount column.
IQR_OUTLIER_STATS_SQL = "\nUNION ALL\n".join(_iqr_sql(c) for c in ("treatment_cost", "medication_cost", "total_amount"))


def _cap_sql(col: str) -> str:
    v = f"CASE WHEN CAST({col} AS VARCHAR) IN ('nan', '-nan', 'NaN') THEN NULL ELSE {col} END"
    return (
        f"CASE WHEN {v} < f_{col}.lo THEN f_{col}.lo WHEN {v} > f_{col}.hi THEN f_{col}.hi ELSE {v} END AS {col}"
    )


def _fence_sql(col: str) -> str:
    v = f"CASE WHEN CAST({col} AS VARCHAR) IN ('nan', '-nan', 'NaN') THEN NULL ELSE {col} END"
    return (
        f"(SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM "
        f"(SELECT quantile_cont({v}, 0.25) AS q1, quantile_cont({v}, 0.75) AS q3 FROM billing_raw)) AS f_{col}"
    )


# Reference SQL (DuckDB): each amount clamped to its own fences, nulls and NaN as null.
CAP_OUTLIERS_IQR_SQL = (
    "SELECT bill_id, patient_id, "
    + ", ".join(_cap_sql(c) for c in ("treatment_cost", "medication_cost", "total_amount"))
    + ", payment_status, insurance_provider FROM billing_raw, "
    + ", ".join(_fence_sql(c) for c in ("treatment_cost", "medication_cost", "total_amount"))
)
