"""Generic cleaning operators: exact-duplicate removal, imputation and mixed-date standardising.

They work on any table; the hospital column names appear only as defaults in the jobs. Counters are
returned as small DataFrames or dicts next to the cleaned table, so callers pay only for what they read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admitflow.functions import sql_text as _q
from admitflow.functions.dates import DEFAULT_CENTURY_PIVOT, parse_mixed_date
from admitflow.functions.missing import UNKNOWN, is_missing, normalize_missing
from admitflow.operators.order_stats import approx_quantiles, exact_quantiles


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Floating-point NaN becomes null; every other cell is unchanged."""
    floats = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    return normalize_missing(df, floats)


def dedup_exact(df: DataFrame) -> DataFrame:
    """One copy of each distinct row; null equals null.

    A distinct aggregate: copies are merged map-side before the shuffle, so a row repeated a billion
    times costs one row per map task, not a hot reducer.
    """
    return df.dropDuplicates()


def missing_counts(df: DataFrame, columns: list[str] | None = None) -> dict[str, int]:
    """Missing cells per column (null, NaN or a placeholder text), from one aggregate."""
    cols = columns if columns is not None else df.columns
    if not cols:
        return {}
    row = df.agg(*[F.count_if(is_missing(df, c)).alias(c) for c in cols]).first()
    return {c: int(row[c]) for c in cols}


def fill_values(df: DataFrame, fills: dict[str, object]) -> DataFrame:
    """Replace missing cells of each column in ``fills`` by its value (None: by null, so no NaN is left)."""
    out = []
    for c in df.columns:
        if c in fills:
            out.append(F.when(is_missing(df, c), F.lit(fills[c]).cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(out)


def column_medians(df: DataFrame, columns: list[str], approximate: bool = False, accuracy: int = 10000) -> dict:
    """Median of each column's non-missing values: exact (interpolated) or from the quantile sketch."""
    if approximate:
        found = approx_quantiles(df, columns, [0.5], accuracy)
    else:
        found = exact_quantiles(df, columns, [0.5])
    return {c: found[c][0] for c in columns}


def impute_median(
    df: DataFrame, columns: list[str] | None = None, approximate: bool = False, accuracy: int = 10000
) -> tuple[DataFrame, dict[str, int]]:
    """Fill missing (null or NaN) numeric cells with their column's median.

    Returns the filled table and the fills per column, listing only columns that had a missing cell.
    A column without any value stays null.
    """
    cols = columns if columns is not None else _numeric_columns(df)
    counts = {c: n for c, n in missing_counts(df, cols).items() if n > 0}
    medians = column_medians(df, list(counts), approximate, accuracy) if counts else {}
    return fill_values(df, medians), counts


def impute_flag(df: DataFrame, columns: list[str] | None = None, flag: str = UNKNOWN) -> tuple[DataFrame, dict[str, int]]:
    """Mark missing text cells (null or a placeholder text) with ``flag``; other cells keep their text."""
    cols = columns if columns is not None else _string_columns(df)
    counts = {c: n for c, n in missing_counts(df, cols).items() if n > 0}
    return fill_values(df, {c: flag for c in cols}), counts


def column_modes(df: DataFrame, columns: list[str]) -> dict[str, str | None]:
    """Most frequent non-null value per column; a tie goes to the smallest value in code-point order.

    Values are counted per (column, value) with map-side combining, then the winner per column is the
    minimum of (-count, value): fixed-size state per column however many distinct values there are.
    """
    if not columns:
        return {}
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]))
    long = df.select(pairs.alias("kv")).select("kv.*").where(F.col("value").isNotNull())
    counted = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    best = counted.groupBy("column_name").agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("value"))).alias("best"))
    found = {r["column_name"]: r["best"]["value"] for r in best.collect()}
    return {c: found.get(c) for c in columns}


def impute_mode(df: DataFrame, columns: list[str] | None = None) -> tuple[DataFrame, dict[str, int]]:
    """Fill missing text cells with the column's most frequent value (smallest on a tie)."""
    cols = columns if columns is not None else _string_columns(df)
    clean = normalize_missing(df, cols)
    counts = {c: n for c, n in missing_counts(clean, cols).items() if n > 0}
    modes = column_modes(clean, list(counts)) if counts else {}
    return fill_values(clean, modes), counts


def standardize_dates(df: DataFrame, date_columns: list[str], pivot: int = DEFAULT_CENTURY_PIVOT) -> DataFrame:
    """Parse each listed, present column from mixed text forms into a date; unreadable text becomes null."""
    present = [c for c in date_columns if c in df.columns]
    return df.select([parse_mixed_date(F.col(c), pivot).alias(c) if c in present else F.col(c) for c in df.columns])


def drop_dateless_rows(df: DataFrame, date_columns: list[str]) -> DataFrame:
    """Drop rows whose listed, present date columns are all null; a no-op when none is present."""
    present = [c for c in date_columns if c in df.columns]
    if not present:
        return df
    return df.dropna(how="all", subset=present)


# Reference SQL (DuckDB) for the cleaning operators over the raw extracts.

_PATIENTS_NORMALIZED = (
    f"SELECT {_q.text_or_null('patient_id')} AS patient_id, {_q.text_or_null('name')} AS name, "
    f"{_q.number_or_null('age')} AS age, {_q.text_or_null('gender')} AS gender, "
    f"{_q.text_or_null('diagnosis')} AS diagnosis, {_q.text_or_null('admission_date')} AS admission_date, "
    f"{_q.text_or_null('discharge_date')} AS discharge_date, {_q.text_or_null('ward')} AS ward FROM patients_raw"
)

DEDUP_EXACT_SQL = f"SELECT DISTINCT * FROM ({_PATIENTS_NORMALIZED})"

IMPUTE_MEDIAN_SQL = """
WITH m AS (
    SELECT quantile_cont(CASE WHEN CAST(treatment_cost AS VARCHAR) IN ('nan', '-nan', 'NaN') THEN NULL ELSE treatment_cost END, 0.5) AS t,
           quantile_cont(CASE WHEN CAST(medication_cost AS VARCHAR) IN ('nan', '-nan', 'NaN') THEN NULL ELSE medication_cost END, 0.5) AS d,
           quantile_cont(CASE WHEN CAST(total_amount AS VARCHAR) IN ('nan', '-nan', 'NaN') THEN NULL ELSE total_amount END, 0.5) AS a
    FROM billing_raw
)
SELECT bill_id, patient_id,
       CASE WHEN treatment_cost IS NULL OR CAST(treatment_cost AS VARCHAR) IN ('nan', '-nan', 'NaN') THEN m.t ELSE treatment_cost END AS treatment_cost,
       CASE WHEN medication_cost IS NULL OR CAST(medication_cost AS VARCHAR) IN ('nan', '-nan', 'NaN') THEN m.d ELSE medication_cost END AS medication_cost,
       CASE WHEN total_amount IS NULL OR CAST(total_amount AS VARCHAR) IN ('nan', '-nan', 'NaN') THEN m.a ELSE total_amount END AS total_amount,
       payment_status, insurance_provider
FROM billing_raw, m
"""

IMPUTE_FLAG_SQL = f"""
SELECT bill_id,
       CASE WHEN {_q.is_missing_text('patient_id')} THEN 'Unknown' ELSE patient_id END AS patient_id,
       treatment_cost, medication_cost, total_amount,
       CASE WHEN {_q.is_missing_text('payment_status')} THEN 'Unknown' ELSE payment_status END AS payment_status,
       CASE WHEN {_q.is_missing_text('insurance_provider')} THEN 'Unknown' ELSE insurance_provider END AS insurance_provider
FROM billing_raw
"""


def _mode_sql(col: str) -> str:
    return (
        f"(SELECT {col} FROM n WHERE {col} IS NOT NULL GROUP BY {col} "
        f"ORDER BY count(*) DESC, {col} ASC LIMIT 1)"
    )


IMPUTE_MODE_SQL = (
    f"WITH n AS ({_PATIENTS_NORMALIZED}) SELECT patient_id, "
    + ", ".join(
        ["coalesce(name, " + _mode_sql("name") + ") AS name", "age"]
        + [f"coalesce({c}, {_mode_sql(c)}) AS {c}" for c in ("gender", "diagnosis", "admission_date", "discharge_date", "ward")]
    )
    + " FROM n"
)

STANDARDIZE_DATES_SQL = (
    f"SELECT patient_id, name, {_q.number_or_null('age')} AS age, gender, diagnosis, "
    f"{_q.parse_date('admission_date')} AS admission_date, {_q.parse_date('discharge_date')} AS discharge_date, ward "
    "FROM patients_raw"
)

DROP_DATELESS_ROWS_SQL = (
    f"SELECT * FROM ({STANDARDIZE_DATES_SQL}) WHERE admission_date IS NOT NULL OR discharge_date IS NOT NULL"
)
