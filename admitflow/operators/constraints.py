"""Rules of the stored tables, checked before any write.

The store declares column types and lengths, unique non-null primary keys, and a foreign key from
bills to patients with cascading deletes. Parquet tables enforce none of these, so they are operators:
each row is converted to the stored types or given a reject reason, keys are checked with aggregates
(combined map-side, so a key repeated a billion times is still one row per task before the shuffle),
and references are checked with salted joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admitflow.functions.dates import DEFAULT_CENTURY_PIVOT, parse_mixed_date
from admitflow.functions.missing import normalize_missing
from admitflow.operators.joins import salted_join
from admitflow.schemas import BILL_TEXT_LIMITS, MONEY, PATIENT_TEXT_LIMITS
from admitflow.session import new_run_dir

REASON = "reject_reason"


def _first_reason(checks: list[tuple[str, Column]]) -> Column:
    """The reason of the first failing check in order, else null."""
    expr = F.lit(None).cast("string")
    for reason, failed in reversed(checks):
        expr = F.when(failed, F.lit(reason)).otherwise(expr)
    return expr


def conform_bills(df: DataFrame, limits: dict[str, int] | None = None, money_columns=("treatment_cost", "medication_cost", "total_amount")) -> DataFrame:
    """Coerce raw bills to the stored types, one row per input row, with ``reject_reason``.

    Placeholder texts and NaN become null first. Amounts are rounded from their shortest decimal form,
    halves away from zero, into decimal(10,2); a value that does not fit fails as ``overflow:<column>``.
    Text longer than its limit fails as ``too_long:<column>``. The first failing column in table order
    names the reason; failing cells are null.
    """
    limits = limits or BILL_TEXT_LIMITS
    clean = normalize_missing(df)
    return _conform_with(clean, limits, {c: MONEY for c in money_columns if c in clean.columns}, {}, {})


def conform_patients(
    df: DataFrame,
    limits: dict[str, int] | None = None,
    date_columns=("admission_date", "discharge_date"),
    pivot: int = DEFAULT_CENTURY_PIVOT,
) -> DataFrame:
    """Coerce raw or cleaned admissions to the stored types, one row per input row, with ``reject_reason``.

    Age is rounded to the nearest integer, halves to even; a value outside the 32-bit range fails as
    ``overflow:age``. Text dates are parsed as by ``standardize_dates``. Over-long text fails as
    ``too_long:<column>``.
    """
    limits = limits or PATIENT_TEXT_LIMITS
    clean = normalize_missing(df)
    dates = {c: pivot for c in date_columns if c in clean.columns}
    return _conform_with(clean, limits, {}, {"age": T.IntegerType()} if "age" in clean.columns else {}, dates)


def _conform_with(df: DataFrame, limits, decimals: dict, integers: dict, dates: dict) -> DataFrame:
    values, failures = {}, {}
    for c in df.columns:
        col = F.col(c)
        if c in decimals:
            converted = col.try_cast(decimals[c])
            values[c], failures[c] = converted, (col.isNotNull() & converted.isNull(), f"overflow:{c}")
        elif c in integers:
            converted = F.bround(col.cast("double"), 0).try_cast(integers[c])
            values[c], failures[c] = converted, (col.isNotNull() & converted.isNull(), f"overflow:{c}")
        elif c in dates:
            values[c] = parse_mixed_date(col, dates[c]) if isinstance(df.schema[c].dataType, T.StringType) else col.cast("date")
        elif c in limits:
            values[c], failures[c] = col, (F.coalesce(F.length(col) > limits[c], F.lit(False)), f"too_long:{c}")
        else:
            values[c] = col
    staged = df.select(
        [values[c].alias(f"_v{i}") for i, c in enumerate(df.columns)]
        + [failures[c][0].alias(f"_f{i}") for i, c in enumerate(df.columns) if c in failures]
    )
    checks = [(failures[c][1], F.col(f"_f{i}")) for i, c in enumerate(df.columns) if c in failures]
    out = []
    for i, c in enumerate(df.columns):
        v = F.col(f"_v{i}")
        out.append((F.when(~F.col(f"_f{i}"), v) if c in failures else v).alias(c))
    return staged.select(*out, _first_reason(checks).alias(REASON))


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-null key values carried by more than one row, one row each."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(key, F.lit(True).alias("_dup"))
    )


def _written_once(keys: DataFrame) -> DataFrame:
    """The same keys, read back from files, so that their true size is known before a join with them moves any rows.

    A short list can then be broadcast, and the rows it marks stay where they are.
    """
    path = new_run_dir(keys.sparkSession, "keys")
    keys.write.parquet(path)
    return keys.sparkSession.read.schema(keys.schema).parquet(path)


def key_reasons(
    conformed: DataFrame, key: str, extra: list[tuple[str, Column]] | None = None, keys_from: DataFrame | None = None
) -> DataFrame:
    """Add the first failing load rule as ``reason``: type, null_key, duplicate_key, then ``extra`` rules.

    A key counts as duplicate when more than one row carries it, failing rows included. Where ``conformed``
    is a join that keeps each row of its input once, give that input as ``keys_from`` to count keys there.
    """
    keys = conformed if keys_from is None else keys_from
    marked = salted_join(conformed, _written_once(duplicate_keys(keys, key)), key, "left", keys_from=keys)
    checks = [
        ("type", F.col(REASON).isNotNull()),
        ("null_key", F.col(key).isNull()),
        ("duplicate_key", F.coalesce(F.col("_dup"), F.lit(False))),
    ] + (extra or [])
    return marked.withColumn("reason", _first_reason(checks)).drop("_dup")


def split_accepted(with_reason: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows without the check columns, rejected rows with their reason)."""
    accepted = with_reason.where(F.col("reason").isNull()).drop("reason", REASON)
    rejected = with_reason.where(F.col("reason").isNotNull())
    return accepted, rejected


RECORD_KEY = "_record_key"


def _keep_key(df: DataFrame, key: str) -> DataFrame:
    """Carry the row's key as written, so a reject can be named even when conforming nulls the key."""
    return df.withColumn(RECORD_KEY, F.col(key))


def patient_checks(cleaned_patients: DataFrame) -> DataFrame:
    """Every cleaned patient in stored types with ``reason``: null when accepted, else the first failing rule."""
    return key_reasons(conform_patients(_keep_key(cleaned_patients, "patient_id")), "patient_id")


def bill_checks(cleaned_bills: DataFrame, accepted_patients: DataFrame) -> DataFrame:
    """Every cleaned bill in stored types with ``reason``; a present patient_id must be an accepted id."""
    conformed = conform_bills(_keep_key(cleaned_bills, "bill_id"))
    parents = accepted_patients.select(F.col("patient_id").alias("_parent")).distinct().withColumn("_known", F.lit(True))
    with_parent = salted_join(
        conformed.withColumn("_parent", F.col("patient_id")), parents, "_parent", "left"
    ).drop("_parent")
    missing_parent = F.col("patient_id").isNotNull() & F.col("_known").isNull()
    return key_reasons(with_parent, "bill_id", [("missing_parent", missing_parent)], conformed).drop("_known")


def check_patients(cleaned_patients: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Conform and key-check patients: (accepted stored-type rows, rejected rows with reason)."""
    accepted, rejected = split_accepted(patient_checks(cleaned_patients))
    return accepted.drop(RECORD_KEY), rejected


def check_bills(cleaned_bills: DataFrame, accepted_patients: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Conform and key-check bills; a present patient_id must be an accepted patient's id."""
    accepted, rejected = split_accepted(bill_checks(cleaned_bills, accepted_patients))
    return accepted.drop(RECORD_KEY), rejected


def reject_listing(rejected: DataFrame, table_name: str, key: str) -> DataFrame:
    """(table_name, record_key, reason) per rejected row; the key as it was before conforming."""
    record = F.col(RECORD_KEY) if RECORD_KEY in rejected.columns else F.col(key)
    return rejected.select(F.lit(table_name).alias("table_name"), record.alias("record_key"), "reason")


def cascade_delete(
    requests: DataFrame, patients: DataFrame, bills: DataFrame, key: str = "patient_id", bill_key: str = "bill_id"
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete the requested patients and all of their bills.

    Returns (removed rows as (table_name, record_key), surviving patients, surviving bills). Requests
    are made distinct first; each patient and each bill is then marked by one left join (salted on
    the bill side, where one patient may carry many bills) and split on the mark, so removed plus
    surviving rows are exactly the input. A request for an unknown patient removes nothing, and no
    surviving bill names a deleted patient.
    """
    deleted = requests.where(F.col(key).isNotNull()).select(key).distinct().withColumn("_deleted", F.lit(True))
    marked_patients = patients.join(deleted, key, "left")
    marked_bills = salted_join(bills, deleted, key, "left")
    gone = F.coalesce(F.col("_deleted"), F.lit(False))
    removed = marked_patients.where(gone).select(F.lit("patients").alias("table_name"), F.col(key).alias("record_key")).unionByName(
        marked_bills.where(gone).select(F.lit("billing").alias("table_name"), F.col(bill_key).alias("record_key"))
    )
    kept_patients = marked_patients.where(~gone).select(patients.columns)
    kept_bills = marked_bills.where(~gone).select(bills.columns)
    return removed, kept_patients, kept_bills


CASCADE_DELETE_SQL = """
WITH deleted AS (SELECT DISTINCT patient_id FROM purge_requests WHERE patient_id IS NOT NULL)
SELECT 'patients' AS table_name, p.patient_id AS record_key FROM patient_records p
WHERE p.patient_id IN (SELECT patient_id FROM deleted)
UNION ALL
SELECT 'billing' AS table_name, b.bill_id AS record_key FROM bill_records b
WHERE b.patient_id IN (SELECT patient_id FROM deleted)
"""


def append_batch(stored: DataFrame, batch_conformed: DataFrame, key: str = "patient_id") -> tuple[DataFrame, DataFrame]:
    """Rows of a conformed batch that may be appended, and the rejected rest with a reason.

    A row is appended when it conforms, its key is present, no other batch row carries the key, and
    the key is not already stored (reason ``already_stored``). Stored rows are never changed, so
    appending the same batch again adds nothing.
    """
    stored_keys = stored.select(F.col(key).alias("_stored_key")).distinct().withColumn("_stored", F.lit(True))
    marked = salted_join(batch_conformed.withColumn("_stored_key", F.col(key)), stored_keys, "_stored_key", "left").drop("_stored_key")
    with_reason = key_reasons(marked, key, [("already_stored", F.coalesce(F.col("_stored"), F.lit(False)))], batch_conformed).drop("_stored")
    return split_accepted(with_reason)


def upsert_batch(stored: DataFrame, batch_conformed: DataFrame, key: str = "patient_id") -> tuple[DataFrame, DataFrame]:
    """Merge a conformed batch into the stored rows: batch rows replace stored rows with their key.

    Returns (merged table, rejected batch rows). Rows failing to conform, or with a null or repeated
    key, are rejected. Stored rows whose key is not in the accepted batch stay as they are.
    """
    accepted, rejected = split_accepted(key_reasons(batch_conformed, key))
    accepted = accepted.select(stored.columns)
    kept = stored.join(accepted.select(key), key, "left_anti")
    return kept.unionByName(accepted), rejected


def _conform_sql(table: str, columns: list[tuple[str, str]], limits: dict[str, int]) -> str:
    """Reference SQL (DuckDB) for conforming a raw table: kinds are text, money, age or date."""
    from admitflow.functions import sql_text as q

    normalized = ", ".join(
        f"{q.number_or_null(c) if kind in ('money', 'age') else q.text_or_null(c)} AS {c}" for c, kind in columns
    )
    converted, failed = {}, []
    for c, kind in columns:
        if kind == "money":
            converted[c] = f"TRY_CAST(CAST({c} AS VARCHAR) AS DECIMAL(10,2))"
            failed.append((c, f"{c} IS NOT NULL AND {converted[c]} IS NULL", f"overflow:{c}"))
        elif kind == "age":
            converted[c] = f"TRY_CAST(round_even({c}, 0) AS INTEGER)"
            failed.append((c, f"{c} IS NOT NULL AND {converted[c]} IS NULL", f"overflow:{c}"))
        elif kind == "date":
            converted[c] = q.parse_date(c)
        else:
            converted[c] = c
            if c in limits:
                failed.append((c, f"coalesce(length({c}) > {limits[c]}, false)", f"too_long:{c}"))
    fails = {c: cond for c, cond, _ in failed}
    outputs = [f"CASE WHEN {fails[c]} THEN NULL ELSE {converted[c]} END AS {c}" if c in fails else f"{converted[c]} AS {c}" for c, _ in columns]
    reason = "CASE " + " ".join(f"WHEN {cond} THEN '{r}'" for _, cond, r in failed) + " END AS reject_reason"
    return f"SELECT {', '.join(outputs)}, {reason} FROM (SELECT {normalized} FROM {table})"


# Reference SQL (DuckDB): raw bills and raw admissions coerced to the stored types with a reason.
CONFORM_SCHEMA_SQL = _conform_sql(
    "billing_raw",
    [("bill_id", "text"), ("patient_id", "text"), ("treatment_cost", "money"), ("medication_cost", "money"),
     ("total_amount", "money"), ("payment_status", "text"), ("insurance_provider", "text")],
    BILL_TEXT_LIMITS,
)
CONFORM_PATIENTS_SQL = _conform_sql(
    "patients_raw",
    [("patient_id", "text"), ("name", "text"), ("age", "age"), ("gender", "text"), ("diagnosis", "text"),
     ("admission_date", "date"), ("discharge_date", "date"), ("ward", "text")],
    PATIENT_TEXT_LIMITS,
)
