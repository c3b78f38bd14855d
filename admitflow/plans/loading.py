"""The load job: conform and key-check cleaned patients and bills, quarantine violations, replace the
stored tables, count rows.

Every row is validated before the first write. Patients are replaced before bills, and replacing
patients first empties the dependent bills, so no stored bill ever names a missing patient. Two
Parquet tables cannot be replaced atomically together; a rerun after a stop repeats both replaces
from the same inputs and ends with the same stored tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitflow.operators.constraints import (
    RECORD_KEY,
    REASON,
    bill_checks,
    check_bills,
    check_patients,
    patient_checks,
    reject_listing,
)
from admitflow.operators.joins import salted_join
from admitflow.schemas import BILLING_STORED
from admitflow.sources.catalog import TableStore

# The quarantine as a table: every rejected row, and for bills the whole row, so that it can be loaded later.
QUARANTINE_DDL = {"rejects": f"table_name STRING, record_key STRING, reason STRING, bill {BILLING_STORED.simpleString()}"}


@dataclass
class LoadChecks:
    accepted_patients: DataFrame
    accepted_bills: DataFrame
    rejects: DataFrame


def check_load(cleaned_patients: DataFrame, cleaned_bills: DataFrame) -> LoadChecks:
    """Split cleaned rows into accepted stored-type rows and rejects with one reason each."""
    good_patients, bad_patients = check_patients(cleaned_patients)
    good_bills, bad_bills = check_bills(cleaned_bills, good_patients)
    rejects = reject_listing(bad_patients, "patients", "patient_id").unionByName(
        reject_listing(bad_bills, "billing", "bill_id")
    )
    return LoadChecks(good_patients, good_bills, rejects)


def run_load(
    spark: SparkSession,
    cleaned_patients: DataFrame,
    cleaned_bills: DataFrame,
    store: TableStore,
    quarantine_path: str,
    on_violation: str = "quarantine",
) -> DataFrame:
    """Create the tables if absent, validate, quarantine rejects, replace patients then bills.

    Each table's checks run once: every row, in stored types and with its reason (null when
    accepted), is staged next to the quarantine; accepted rows, rejects and the bills' parent set are
    all read from the staged tables. With ``on_violation="fail"`` any reject raises before the stored
    tables are touched. The stored tables are never read by the plans that overwrite them. The quarantine
    holds rejected bills whole (column ``bill``), see ``load_late_patients``.
    """
    store.create_tables()
    staging = f"{quarantine_path.rstrip('/')}_checked"
    patient_checks(cleaned_patients).write.mode("overwrite").parquet(f"{staging}/patients")
    checked_patients = spark.read.parquet(f"{staging}/patients")
    accepted_patients = checked_patients.where(F.col("reason").isNull()).drop("reason", REASON, RECORD_KEY)
    bill_checks(cleaned_bills, accepted_patients).write.mode("overwrite").parquet(f"{staging}/billing")
    checked_bills = spark.read.parquet(f"{staging}/billing")
    accepted_bills = checked_bills.where(F.col("reason").isNull()).drop("reason", REASON, RECORD_KEY)
    rejected_bills = checked_bills.where(F.col("reason").isNotNull()).select(
        F.lit("billing").alias("table_name"), F.col(RECORD_KEY).alias("record_key"), "reason", F.struct(*BILLING_STORED.names).alias("bill")
    )
    rejects = reject_listing(checked_patients.where(F.col("reason").isNotNull()), "patients", "patient_id").unionByName(
        rejected_bills, allowMissingColumns=True
    )
    rejects.write.mode("overwrite").parquet(quarantine_path)
    if on_violation == "fail" and spark.read.parquet(quarantine_path).limit(1).count() > 0:
        raise ValueError(f"load rejected rows; see {quarantine_path}")
    store.load(accepted_patients, "patients", "replace")
    store.load(accepted_bills, "billing", "replace")
    return store.row_counts()


def append_to_store(spark: SparkSession, store: TableStore, batch: DataFrame, staging_path: str) -> DataFrame:
    """Append the valid new keys of a conformed patient batch to the stored patients; return rejects.

    Stored rows are never rewritten (append mode), and the accepted rows are staged before the append
    so the plan that writes never reads the table it writes to. Appending the same batch again adds
    nothing: every key is then already stored.
    """
    from admitflow.operators.constraints import append_batch

    accepted, rejected = append_batch(store.read("patients"), batch)
    accepted.write.mode("overwrite").parquet(f"{staging_path}/accepted")
    rejected.write.mode("overwrite").parquet(f"{staging_path}/rejected")
    store.load(spark.read.parquet(f"{staging_path}/accepted"), "patients", "append")
    return spark.read.parquet(f"{staging_path}/rejected")


def upsert_into_store(spark: SparkSession, store: TableStore, batch: DataFrame, staging_path: str) -> DataFrame:
    """Merge a conformed patient batch into the stored patients by key; return the rejected batch rows.

    The merged table is written beside the stored one and switched to last, so a stop at any point leaves
    either the old or the new table, and a rerun merges again. Bills are kept: an upsert changes no keys.
    """
    from admitflow.operators.constraints import upsert_batch

    merged, rejected = upsert_batch(store.read("patients"), batch)
    rejected.write.mode("overwrite").parquet(f"{staging_path}/rejected")
    store.publish(merged, "patients")
    return spark.read.parquet(f"{staging_path}/rejected")


def load_late_patients(spark: SparkSession, late: DataFrame, store: TableStore, quarantine: TableStore, staging_path: str) -> DataFrame:
    """Insert late patients, then load the quarantined bills that were waiting for them.

    ``late`` holds patients in stored types; those with a new, unrepeated id are inserted and stored
    patients never change. Every bill quarantined as ``missing_parent`` is tried again: it is ``loaded`` if
    its patient is stored by now, else it stays ``waiting`` in quarantine, as do rows rejected for other
    reasons. Returns one row per bill tried again (bill_id, patient_id, outcome).

    Patients are written before bills, and loaded bills leave the quarantine last. A run after a stop
    therefore tries the same bills again, and skips those that the stopped run had stored already.
    """
    append_to_store(spark, store, late.withColumn(REASON, F.lit(None).cast("string")), f"{staging_path}/patients")
    waiting = quarantine.read("rejects").where("reason = 'missing_parent'").withColumn("patient_id", F.col("bill.patient_id"))
    arrived = store.read("patients").select("patient_id", F.lit(True).alias("arrived"))
    outcome = F.when(F.col("arrived"), "loaded").otherwise("waiting")
    # Many waiting bills may name the same placeholder patient.
    retried = salted_join(waiting, arrived, "patient_id", "left").withColumn("outcome", outcome).drop("arrived")
    retried.write.mode("overwrite").parquet(f"{staging_path}/retried")
    retried = spark.read.parquet(f"{staging_path}/retried")

    due = retried.where("outcome = 'loaded'").select("bill.*").join(store.read("billing").select("bill_id"), "bill_id", "left_anti")
    due.write.mode("overwrite").parquet(f"{staging_path}/due")
    store.load(spark.read.parquet(f"{staging_path}/due"), "billing", "append")

    rejects = quarantine.read("rejects")
    still_waiting = retried.where("outcome = 'waiting'").select(rejects.columns)
    quarantine.publish(rejects.where("reason <> 'missing_parent'").unionByName(still_waiting), "rejects")
    return retried.select("bill.bill_id", "patient_id", "outcome")


def cascade_delete_in_store(spark: SparkSession, store: TableStore, requests: DataFrame, staging_path: str) -> DataFrame:
    """Delete the requested patients and all their bills from the store; return the removed rows.

    The surviving bills are switched to first, then the surviving patients, so no stored bill names a
    deleted patient at any point. A rerun after a stop ends with the same tables. Given the same
    ``staging_path`` it also returns every row that the stopped run removed; give each delete a new path.
    """
    from admitflow.operators.constraints import cascade_delete

    removed, kept_patients, kept_bills = cascade_delete(requests, store.read("patients"), store.read("billing"))
    removed.write.mode("append").parquet(f"{staging_path}/removed")
    store.publish(kept_bills, "billing")
    store.publish(kept_patients, "patients")
    return spark.read.parquet(f"{staging_path}/removed").distinct()


def _load_checks_sql() -> str:
    """Reference SQL (DuckDB) CTEs: cleaned rows conformed, with their first failing load rule."""
    from admitflow.plans.cleaning import CLEAN_BILLING_SQL, CLEAN_PATIENTS_SQL
    from admitflow.schemas import BILL_TEXT_LIMITS, PATIENT_TEXT_LIMITS

    p_long = " OR ".join(f"coalesce(length({c}) > {n}, false)" for c, n in PATIENT_TEXT_LIMITS.items())
    b_long = " OR ".join(f"coalesce(length({c}) > {n}, false)" for c, n in BILL_TEXT_LIMITS.items())
    money = ("treatment_cost", "medication_cost", "total_amount")
    b_overflow = " OR ".join(f"({c} IS NOT NULL AND TRY_CAST(CAST({c} AS VARCHAR) AS DECIMAL(10,2)) IS NULL)" for c in money)
    return f"""
cp AS ({CLEAN_PATIENTS_SQL}),
cb AS ({CLEAN_BILLING_SQL}),
pk AS (SELECT *, ({p_long}) OR (age IS NOT NULL AND TRY_CAST(round_even(age, 0) AS INTEGER) IS NULL) AS bad_type,
              CASE WHEN length(patient_id) > 50 THEN NULL ELSE patient_id END AS k FROM cp),
pd AS (SELECT k FROM pk WHERE k IS NOT NULL GROUP BY k HAVING count(*) > 1),
pr AS (SELECT pk.patient_id AS record_key, pk.k, pk.name, TRY_CAST(round_even(pk.age, 0) AS INTEGER) AS age, pk.gender,
              pk.diagnosis, pk.admission_date, pk.discharge_date, pk.ward,
              CASE WHEN bad_type THEN 'type' WHEN pk.k IS NULL THEN 'null_key'
                   WHEN pk.k IN (SELECT k FROM pd) THEN 'duplicate_key' END AS reason FROM pk),
good AS (SELECT k FROM pr WHERE reason IS NULL),
bk AS (SELECT *, ({b_long}) OR {b_overflow} AS bad_type,
              CASE WHEN length(bill_id) > 50 THEN NULL ELSE bill_id END AS k,
              CASE WHEN length(patient_id) > 50 THEN NULL ELSE patient_id END AS ref FROM cb),
bd AS (SELECT k FROM bk WHERE k IS NOT NULL GROUP BY k HAVING count(*) > 1),
br AS (SELECT bk.bill_id AS record_key, bk.k, bk.ref,
              TRY_CAST(CAST(bk.treatment_cost AS VARCHAR) AS DECIMAL(10,2)) AS treatment_cost,
              TRY_CAST(CAST(bk.medication_cost AS VARCHAR) AS DECIMAL(10,2)) AS medication_cost,
              TRY_CAST(CAST(bk.total_amount AS VARCHAR) AS DECIMAL(10,2)) AS total_amount,
              bk.payment_status, bk.insurance_provider,
              CASE WHEN bad_type THEN 'type' WHEN bk.k IS NULL THEN 'null_key'
                   WHEN bk.k IN (SELECT k FROM bd) THEN 'duplicate_key'
                   WHEN bk.ref IS NOT NULL AND bk.ref NOT IN (SELECT k FROM good) THEN 'missing_parent' END AS reason FROM bk)
"""


# Reference SQL (DuckDB): every cleaned row the load rejects, and the row counts it stores.
LOAD_REJECTS_SQL = (
    "WITH " + _load_checks_sql().strip() + "\n"
    "SELECT 'patients' AS table_name, record_key, reason FROM pr WHERE reason IS NOT NULL\n"
    "UNION ALL SELECT 'billing' AS table_name, record_key, reason FROM br WHERE reason IS NOT NULL"
)
LOAD_RUN_SQL = (
    "WITH " + _load_checks_sql().strip() + "\n"
    "SELECT 'patients' AS table_name, count(*) FILTER (WHERE reason IS NULL) AS row_count FROM pr\n"
    "UNION ALL SELECT 'billing' AS table_name, count(*) FILTER (WHERE reason IS NULL) AS row_count FROM br"
)

# Reference SQL (DuckDB): the bills that wait for a patient after the load, once patient_records arrive late.
LATE_PATIENTS_RUN_SQL = (
    "WITH " + _load_checks_sql().strip() + "\n"
    "SELECT record_key AS bill_id, ref AS patient_id,\n"
    "       CASE WHEN ref IN (SELECT patient_id FROM patient_records) THEN 'loaded' ELSE 'waiting' END AS outcome\n"
    "FROM br WHERE reason = 'missing_parent'"
)


def _batch_sql() -> str:
    """Reference SQL (DuckDB) CTEs: the cleaned, conformed patient batch with its batch-level reason."""
    from admitflow.plans.cleaning import CLEAN_PATIENTS_SQL
    from admitflow.schemas import PATIENT_TEXT_LIMITS

    p_long = " OR ".join(f"coalesce(length({c}) > {n}, false)" for c, n in PATIENT_TEXT_LIMITS.items())
    return f"""
cp AS ({CLEAN_PATIENTS_SQL}),
pk AS (SELECT CASE WHEN length(patient_id) > 50 THEN NULL ELSE patient_id END AS patient_id,
              CASE WHEN length(name) > 255 THEN NULL ELSE name END AS name,
              TRY_CAST(round_even(age, 0) AS INTEGER) AS age,
              CASE WHEN length(gender) > 50 THEN NULL ELSE gender END AS gender,
              CASE WHEN length(diagnosis) > 255 THEN NULL ELSE diagnosis END AS diagnosis,
              admission_date, discharge_date,
              CASE WHEN length(ward) > 100 THEN NULL ELSE ward END AS ward,
              ({p_long}) OR (age IS NOT NULL AND TRY_CAST(round_even(age, 0) AS INTEGER) IS NULL) AS bad_type FROM cp),
dup AS (SELECT patient_id FROM pk WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(*) > 1),
batch AS (SELECT patient_id, name, age, gender, diagnosis, admission_date, discharge_date, ward FROM pk
          WHERE NOT bad_type AND patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM dup))
"""


# Reference SQL (DuckDB): the stored patients after appending the new keys of the cleaned batch,
# and after merging the cleaned batch in by key.
APPEND_LOAD_SQL = (
    "WITH " + _batch_sql().strip() + "\n"
    "SELECT * FROM patient_records UNION ALL "
    "SELECT * FROM batch WHERE patient_id NOT IN (SELECT patient_id FROM patient_records)"
)
UPSERT_PATIENT_RECORDS_SQL = (
    "WITH " + _batch_sql().strip() + "\n"
    "SELECT * FROM patient_records WHERE patient_id NOT IN (SELECT patient_id FROM batch) UNION ALL SELECT * FROM batch"
)


def _loaded_tables_sql() -> str:
    """CTEs named like the stored tables, holding what the load run stores."""
    return (
        "WITH " + _load_checks_sql().strip() + ",\n"
        "patient_records AS (SELECT record_key AS patient_id, name, age, gender, diagnosis, admission_date, "
        "discharge_date, ward FROM pr WHERE reason IS NULL),\n"
        "bill_records AS (SELECT record_key AS bill_id, ref AS patient_id, treatment_cost, medication_cost, total_amount, "
        "payment_status, insurance_provider FROM br WHERE reason IS NULL)\n"
    )


def _query_counts_sql(prefix: str) -> str:
    from admitflow.operators import analytics

    parts = [
        f"SELECT '{name}' AS query, CAST(count(*) AS BIGINT) AS row_count FROM ({getattr(analytics, name.upper() + '_SQL')})"
        for name in analytics.FIXED_QUERIES
    ]
    return prefix + "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB): rows of each of the eight analyses over the stored tables, and over the
# tables that the raw extracts become after cleaning and loading.
RUN_ALL_QUERIES_SQL = _query_counts_sql("")
END_TO_END_RUN_SQL = _query_counts_sql(_loaded_tables_sql())
