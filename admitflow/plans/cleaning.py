"""The cleaning job: raw admissions and bills in, cleaned tables and audit counters out.

Order matters and is kept: copies are dropped first; medians are taken after deduplication and before
dateless rows go; every missing text (keys and dates included) is flagged 'Unknown' before dates are
parsed, so a missing date is counted as filled and then parses back to null; quartiles for capping are
taken after imputation and include bills whose patient is unknown; capping is per column, so a total
can stop being the sum of its parts. The deduplicated table is persisted because four passes read it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admitflow.functions.dates import DEFAULT_CENTURY_PIVOT
from admitflow.functions.missing import UNKNOWN, is_missing, normalize_missing
from admitflow.operators.cleaning import dedup_exact, drop_dateless_rows, fill_values, standardize_dates
from admitflow.operators.order_stats import exact_quantiles
from admitflow.operators.outliers import cap_to_fences, fences_from_quartiles, outlier_counts
from admitflow.operators.quality import flag_orphans, integrity_counts, orphan_keys
from admitflow.schemas import AMOUNT_COLUMNS, BILLING_RAW, DATE_COLUMNS, PATIENTS_RAW
from admitflow.sources.csv import csv_scan
from admitflow.sources.files import require_paths
from admitflow.sources.json_report import write_json_report
from admitflow.sources.writes import write_counted

COUNTER_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("column", T.StringType()),
        T.StructField("value", T.LongType()),
    ]
)


@dataclass
class Cleaned:
    """A cleaned table (lazy), its counters as (metric, column, value), and what it keeps persisted."""

    table: DataFrame
    counters: list[tuple[str, str | None, int]]
    persisted: list[DataFrame] = field(default_factory=list)

    def release(self) -> None:
        for df in self.persisted:
            df.unpersist()


def _dedup_and_profile(raw: DataFrame) -> tuple[DataFrame, int, int, dict[str, int], list[str]]:
    """Normalise missing cells, drop exact copies, and profile the result in one aggregate.

    Returns the persisted deduplicated table, rows before and after, missing cells per column and the
    numeric columns.
    """
    original = raw.count()
    deduped = dedup_exact(normalize_missing(raw)).persist(StorageLevel.MEMORY_AND_DISK)
    numeric = [f.name for f in deduped.schema.fields if isinstance(f.dataType, T.NumericType)]
    row = deduped.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(is_missing(deduped, c)).alias(c) for c in deduped.columns]
    ).first()
    missing = {c: int(row[c]) for c in deduped.columns}
    return deduped, original, int(row["_rows"]), missing, numeric


def _fill(
    deduped: DataFrame, missing: dict[str, int], medians: dict[str, float | None]
) -> tuple[DataFrame, list[tuple[str, str | None, int]]]:
    """Median for numeric columns, 'Unknown' for text; counters list only columns with a missing cell."""
    numeric = [f.name for f in deduped.schema.fields if isinstance(f.dataType, T.NumericType) and missing[f.name] > 0]
    text = [f.name for f in deduped.schema.fields if isinstance(f.dataType, T.StringType) and missing[f.name] > 0]
    filled = fill_values(deduped, {**{c: medians.get(c) for c in numeric}, **{c: UNKNOWN for c in text}})
    counters = [("numeric_filled_median", c, missing[c]) for c in numeric]
    counters += [("categorical_filled", c, missing[c]) for c in text]
    return filled, counters


def _medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    if not columns:
        return {}
    return {c: v[0] for c, v in exact_quantiles(df, columns, [0.5]).items()}


def clean_patients(raw: DataFrame, date_columns=DATE_COLUMNS, pivot: int = DEFAULT_CENTURY_PIVOT) -> Cleaned:
    """Drop copies, fill gaps (median age, 'Unknown' text), parse mixed dates, drop rows with no date."""
    deduped, original, kept, missing, numeric = _dedup_and_profile(raw)
    gaps = [c for c in numeric if missing[c] > 0]
    filled, fill_counters = _fill(deduped, missing, _medians(deduped, gaps))
    present = [c for c in date_columns if c in filled.columns]
    cleaned = drop_dateless_rows(standardize_dates(filled, present, pivot), present)
    counters = [("original_rows", None, original), ("duplicates_removed", None, original - kept)]
    counters += fill_counters + [("dates_standardized", c, 1) for c in present]
    return Cleaned(cleaned, counters, [deduped])


def clean_billing(raw: DataFrame, amount_columns=AMOUNT_COLUMNS) -> Cleaned:
    """Drop copies, fill gaps (median amounts, 'Unknown' text), clamp each amount to its IQR fences."""
    deduped, original, kept, missing, numeric = _dedup_and_profile(raw)
    amounts = [c for c in amount_columns if c in deduped.columns]
    gaps = [c for c in numeric if missing[c] > 0]
    filled, fill_counters = _fill(deduped, missing, _medians(deduped, gaps))
    quartiles = exact_quantiles(filled, amounts, [0.25, 0.75])
    fences = {c: fences_from_quartiles(*quartiles[c]) for c in amounts}
    capped_counts = outlier_counts(filled, fences)
    cleaned = cap_to_fences(filled, fences)
    counters = [("original_rows", None, original), ("duplicates_removed", None, original - kept)]
    counters += fill_counters + [("outliers_capped", c, capped_counts.get(c, 0)) for c in amount_columns]
    return Cleaned(cleaned, counters, [deduped])


def billing_integrity(
    cleaned_bills: DataFrame, cleaned_patients: DataFrame, invalid_ids_path: str | None = None
) -> list[tuple[str, str | None, int]]:
    """Referential-integrity counters of cleaned bills against cleaned patients; nothing is removed.

    Bills are matched to patients once; the counts and, when a path is given, the distinct invalid
    patient ids written there as JSON lines both come from that one marked (narrow, persisted) table.
    """
    flagged = flag_orphans(cleaned_bills, cleaned_patients).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        row = integrity_counts(flagged).first()
        if invalid_ids_path:
            orphan_keys(flagged).write.mode("overwrite").option("ignoreNullFields", "false").json(invalid_ids_path)
    finally:
        flagged.unpersist()
    return [(m, None, int(row[m])) for m in ("total_billing_records", "records_without_valid_patient", "invalid_patient_ids_found")]


def counters_frame(spark: SparkSession, dataset: str, counters: list[tuple[str, str | None, int]]) -> DataFrame:
    return spark.createDataFrame([(dataset, m, c, int(v)) for m, c, v in counters], COUNTER_SCHEMA)


def nested_report(dataset: str, counters: list[tuple[str, str | None, int]], extra: dict | None = None) -> dict:
    """The audit report of one dataset as nested counters."""
    flat = {(m, c): v for m, c, v in counters}
    report = {
        "dataset": dataset,
        "original_rows": flat.get(("original_rows", None)),
        "cleaned_rows": flat.get(("cleaned_rows", None)),
        "removed_rows": flat.get(("removed_rows", None)),
        "actions": {
            "duplicates_removed": flat.get(("duplicates_removed", None)),
            "missing_values_handled": {
                "numeric_filled_median": {c: v for (m, c), v in flat.items() if m == "numeric_filled_median"},
                "categorical_filled": {c: v for (m, c), v in flat.items() if m == "categorical_filled"},
            },
        },
    }
    dates = [c for (m, c) in flat if m == "dates_standardized"]
    if dates:
        report["actions"]["dates_standardized"] = dates
    for (m, c), v in flat.items():
        if m == "outliers_capped":
            report["actions"][f"outliers_capped_{c}"] = v
    if ("total_billing_records", None) in flat:
        report["actions"]["referential_integrity"] = {
            "total_billing_records": flat[("total_billing_records", None)],
            "records_without_valid_patient": flat[("records_without_valid_patient", None)],
            "invalid_patient_ids_found": flat[("invalid_patient_ids_found", None)],
        }
    report.update(extra or {})
    return report


def clean_and_write_both(
    patients_raw: DataFrame, bills_raw: DataFrame, patients_path: str, bills_path: str, fmt: str = "parquet"
) -> tuple[list, list]:
    """Clean both extracts and write them, as two concurrent groups of Spark jobs.

    The two cleanings are independent; only the referential audit, done afterwards on the written
    tables, needs both. Returns each dataset's counters with cleaned and removed rows added.
    """

    def one(raw: DataFrame, cleaner, path: str) -> list:
        cleaned = cleaner(raw)
        try:
            written = write_counted(cleaned.table, path, fmt)
        finally:
            cleaned.release()
        original = cleaned.counters[0][2]
        return [cleaned.counters[0], ("cleaned_rows", None, written), ("removed_rows", None, original - written)] + cleaned.counters[1:]

    with ThreadPoolExecutor(max_workers=2) as pool:
        patients = pool.submit(one, patients_raw, clean_patients, patients_path)
        bills = pool.submit(one, bills_raw, clean_billing, bills_path)
        return patients.result(), bills.result()


@dataclass
class CleaningOutputs:
    patients_path: str
    billing_path: str
    patients_report_path: str
    billing_report_path: str
    invalid_ids_path: str
    counters: DataFrame


def read_source(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    if fmt == "csv":
        return csv_scan(spark, path, schema)
    if fmt == "parquet":
        return spark.read.parquet(path)
    raise ValueError(f"unsupported input format: {fmt}")


def run_cleaning(
    spark: SparkSession,
    patients_path: str,
    billing_path: str,
    out_dir: str,
    input_format: str = "parquet",
    output_format: str = "parquet",
) -> CleaningOutputs:
    """Check both inputs exist, clean patients then bills, write both tables and one report per dataset.

    Every output is written in overwrite mode at a fixed place under ``out_dir``, so a rerun after a
    stop replaces partial outputs and ends with the same files.
    """
    require_paths(spark, {"patients": patients_path, "billing": billing_path})
    out = out_dir.rstrip("/")
    paths = CleaningOutputs(
        f"{out}/patients_cleaned", f"{out}/billing_cleaned", f"{out}/reports/patients_cleaning_report",
        f"{out}/reports/billing_cleaning_report", f"{out}/reports/billing_invalid_patient_ids", None,
    )
    p_counters, b_counters = clean_and_write_both(
        read_source(spark, patients_path, input_format, PATIENTS_RAW),
        read_source(spark, billing_path, input_format, BILLING_RAW),
        paths.patients_path,
        paths.billing_path,
        output_format,
    )
    cleaned_patients = read_source(spark, paths.patients_path, output_format, PATIENTS_RAW)
    cleaned_bills = read_source(spark, paths.billing_path, output_format, BILLING_RAW)
    b_counters = b_counters + billing_integrity(cleaned_bills, cleaned_patients, paths.invalid_ids_path)
    write_json_report(spark, nested_report("patients", p_counters), paths.patients_report_path)
    write_json_report(
        spark, nested_report("billing", b_counters, {"invalid_patient_ids_path": paths.invalid_ids_path}), paths.billing_report_path
    )
    paths.counters = counters_frame(spark, "patients", p_counters).unionByName(counters_frame(spark, "billing", b_counters))
    return paths


def _filled_sql(cols: list[tuple[str, str]], medians: str) -> str:
    parts = []
    for c, kind in cols:
        parts.append(f"coalesce(d.{c}, {medians}.{c}) AS {c}" if kind == "number" else f"coalesce(d.{c}, 'Unknown') AS {c}")
    return ", ".join(parts)


_PATIENT_KINDS = [("patient_id", "text"), ("name", "text"), ("age", "number"), ("gender", "text"), ("diagnosis", "text"),
                  ("admission_date", "text"), ("discharge_date", "text"), ("ward", "text")]
_BILL_KINDS = [("bill_id", "text"), ("patient_id", "text"), ("treatment_cost", "number"), ("medication_cost", "number"),
               ("total_amount", "number"), ("payment_status", "text"), ("insurance_provider", "text")]


def _normalized_sql(table: str, kinds: list[tuple[str, str]]) -> str:
    from admitflow.functions import sql_text as q

    cols = ", ".join(f"{q.number_or_null(c) if k == 'number' else q.text_or_null(c)} AS {c}" for c, k in kinds)
    return f"SELECT {cols} FROM {table}"


def _clean_patients_sql() -> str:
    from admitflow.functions import sql_text as q

    return f"""
WITH d AS (SELECT DISTINCT * FROM ({_normalized_sql('patients_raw', _PATIENT_KINDS)})),
m AS (SELECT quantile_cont(age, 0.5) AS age FROM d),
f AS (SELECT {_filled_sql(_PATIENT_KINDS, 'm')} FROM d, m),
p AS (SELECT patient_id, name, age, gender, diagnosis, {q.parse_date('admission_date')} AS admission_date,
             {q.parse_date('discharge_date')} AS discharge_date, ward FROM f)
SELECT * FROM p WHERE admission_date IS NOT NULL OR discharge_date IS NOT NULL
"""


def _cap_sql(c: str) -> str:
    lo, hi = f"(q.{c}_1 - 1.5 * (q.{c}_3 - q.{c}_1))", f"(q.{c}_3 + 1.5 * (q.{c}_3 - q.{c}_1))"
    return f"CASE WHEN {c} < {lo} THEN {lo} WHEN {c} > {hi} THEN {hi} ELSE {c} END AS {c}"


def _clean_billing_sql() -> str:
    amounts = ("treatment_cost", "medication_cost", "total_amount")
    medians = ", ".join(f"quantile_cont({c}, 0.5) AS {c}" for c in amounts)
    quartiles = ", ".join(f"quantile_cont({c}, 0.25) AS {c}_1, quantile_cont({c}, 0.75) AS {c}_3" for c in amounts)
    return f"""
WITH d AS (SELECT DISTINCT * FROM ({_normalized_sql('billing_raw', _BILL_KINDS)})),
m AS (SELECT {medians} FROM d),
f AS (SELECT {_filled_sql(_BILL_KINDS, 'm')} FROM d, m),
q AS (SELECT {quartiles} FROM f)
SELECT bill_id, patient_id, {', '.join(_cap_sql(c) for c in amounts)}, payment_status, insurance_provider FROM f, q
"""


# Reference SQL (DuckDB) for the cleaned admissions and the cleaned bills.
CLEAN_PATIENTS_SQL = _clean_patients_sql()
CLEAN_BILLING_SQL = _clean_billing_sql()


def _cleaning_run_sql() -> str:
    amounts = ("treatment_cost", "medication_cost", "total_amount")
    p_text = [c for c, k in _PATIENT_KINDS if k == "text"]
    b_text = [c for c, k in _BILL_KINDS if k == "text"]
    medians = ", ".join(f"quantile_cont({c}, 0.5) AS {c}" for c in amounts)
    quartiles = ", ".join(f"quantile_cont({c}, 0.25) AS {c}_1, quantile_cont({c}, 0.75) AS {c}_3" for c in amounts)

    def counter(ds: str, metric: str, column: str | None, value: str, source: str, only_positive: bool = False) -> str:
        col = "NULL" if column is None else f"'{column}'"
        sql = f"SELECT '{ds}' AS dataset, '{metric}' AS metric, CAST({col} AS VARCHAR) AS \"column\", CAST({value} AS BIGINT) AS value FROM {source}"
        return f"SELECT * FROM ({sql}) WHERE value > 0" if only_positive else sql

    parts = [
        counter("patients", "original_rows", None, "count(*)", "patients_raw"),
        counter("patients", "cleaned_rows", None, "count(*)", "cp"),
        counter("patients", "removed_rows", None, "(SELECT count(*) FROM patients_raw) - count(*)", "cp"),
        counter("patients", "duplicates_removed", None, "(SELECT count(*) FROM patients_raw) - count(*)", "pd"),
        counter("patients", "numeric_filled_median", "age", "count(*) FILTER (WHERE age IS NULL)", "pd", True),
        *[counter("patients", "categorical_filled", c, f"count(*) FILTER (WHERE {c} IS NULL)", "pd", True) for c in p_text],
        counter("patients", "dates_standardized", "admission_date", "1", "(SELECT 1)"),
        counter("patients", "dates_standardized", "discharge_date", "1", "(SELECT 1)"),
        counter("billing", "original_rows", None, "count(*)", "billing_raw"),
        counter("billing", "cleaned_rows", None, "count(*)", "bd"),
        counter("billing", "removed_rows", None, "(SELECT count(*) FROM billing_raw) - count(*)", "bd"),
        counter("billing", "duplicates_removed", None, "(SELECT count(*) FROM billing_raw) - count(*)", "bd"),
        *[counter("billing", "numeric_filled_median", c, f"count(*) FILTER (WHERE {c} IS NULL)", "bd", True) for c in amounts],
        *[counter("billing", "categorical_filled", c, f"count(*) FILTER (WHERE {c} IS NULL)", "bd", True) for c in b_text],
        *[
            counter("billing", "outliers_capped", c,
                    f"count(*) FILTER (WHERE {c} < q.{c}_1 - 1.5 * (q.{c}_3 - q.{c}_1) OR {c} > q.{c}_3 + 1.5 * (q.{c}_3 - q.{c}_1))",
                    "bf, q")
            for c in amounts
        ],
        counter("billing", "total_billing_records", None, "count(*)", "bf"),
        counter("billing", "records_without_valid_patient", None, "count(*)", "orphans"),
        counter("billing", "invalid_patient_ids_found", None, "count(DISTINCT patient_id)", "orphans"),
    ]
    return f"""
WITH pd AS (SELECT DISTINCT * FROM ({_normalized_sql('patients_raw', _PATIENT_KINDS)})),
cp AS ({CLEAN_PATIENTS_SQL}),
bd AS (SELECT DISTINCT * FROM ({_normalized_sql('billing_raw', _BILL_KINDS)})),
m AS (SELECT {medians} FROM bd),
bf AS (SELECT {_filled_sql(_BILL_KINDS, "m")} FROM bd AS d, m),
q AS (SELECT {quartiles} FROM bf),
orphans AS (SELECT patient_id FROM bf WHERE patient_id NOT IN (SELECT patient_id FROM cp))
""" + "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB): the audit counters of the cleaning run, and the bill half of them.
CLEANING_RUN_SQL = _cleaning_run_sql()
CLEANING_REPORT_SQL = f"SELECT * FROM ({CLEANING_RUN_SQL}) WHERE dataset = 'billing'"
