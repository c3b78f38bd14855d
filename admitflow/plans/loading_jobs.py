"""Loading and store-maintenance jobs over a tables folder.

Jobs that write keep their stored tables and staging files under a fresh folder in the shared
checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from admitflow.operators import constraints
from admitflow.plans.cleaning import clean_and_write_both, clean_patients
from admitflow.plans.loading import QUARANTINE_DDL, check_load, load_late_patients, run_load
from admitflow.plans.merging import change_log, merge_extracts
from admitflow.session import new_run_dir
from admitflow.sources.catalog import TableStore
from admitflow.sources.tables import bill_records, billing_raw, patient_records, patients_raw, purge_requests


def conform_schema_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return constraints.conform_bills(billing_raw(spark, tables_dir))


def conform_patients_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return constraints.conform_patients(patients_raw(spark, tables_dir))


def _cleaned_inputs(spark: SparkSession, tables_dir: str, run_dir: str) -> tuple[DataFrame, DataFrame]:
    """Clean both raw extracts and write them, returning the written tables (lineage cut)."""
    clean_and_write_both(
        patients_raw(spark, tables_dir), billing_raw(spark, tables_dir), f"{run_dir}/patients_cleaned", f"{run_dir}/billing_cleaned"
    )
    return spark.read.parquet(f"{run_dir}/patients_cleaned"), spark.read.parquet(f"{run_dir}/billing_cleaned")


def load_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw extracts, then load them into a fresh store; returns row counts per stored table."""
    run_dir = new_run_dir(spark, "load-run")
    patients, bills = _cleaned_inputs(spark, tables_dir, run_dir)
    store = TableStore(spark, f"{run_dir}/store", database=f"hospital_{run_dir.rsplit('-', 1)[-1]}")
    return run_load(spark, patients, bills, store, f"{run_dir}/quarantine")


def load_then_late_patients(spark: SparkSession, tables_dir: str, run_dir: str) -> tuple[DataFrame, TableStore, TableStore]:
    """Load the raw extracts, then patient_records as late arrivals: (bills tried again, store, quarantine)."""
    patients, bills = _cleaned_inputs(spark, tables_dir, run_dir)
    database = f"hospital_{run_dir.rsplit('-', 1)[-1]}"
    store = TableStore(spark, f"{run_dir}/store", database=database)
    quarantine = TableStore(spark, f"{run_dir}/quarantine", f"{database}_quarantine", QUARANTINE_DDL, {})
    run_load(spark, patients, bills, store, quarantine.location("rejects"))
    quarantine.create_tables()
    return load_late_patients(spark, patient_records(spark, tables_dir), store, quarantine, f"{run_dir}/late"), store, quarantine


def late_patients_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quarantined bill whose patient was missing, and whether a late patient let it be loaded."""
    return load_then_late_patients(spark, tables_dir, new_run_dir(spark, "late-patients"))[0]


def load_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned row the load would reject, with its table, key and first failing rule."""
    run_dir = new_run_dir(spark, "load-rejects")
    patients, bills = _cleaned_inputs(spark, tables_dir, run_dir)
    return check_load(patients, bills).rejects


def load_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the stored bills with bill_records and return the stored rows."""
    run_dir = new_run_dir(spark, "load-table")
    store = TableStore(spark, f"{run_dir}/store", database=f"hospital_{run_dir.rsplit('-', 1)[-1]}")
    store.create_tables()
    store.load(bill_records(spark, tables_dir), "billing", "replace")
    return store.read("billing")


def _batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned, conformed patient batch made from the raw admissions (written, lineage cut)."""
    run_dir = new_run_dir(spark, "patient-batch")
    cleaned = clean_patients(patients_raw(spark, tables_dir))
    conformed = constraints.conform_patients(cleaned.table)
    conformed.write.mode("overwrite").parquet(f"{run_dir}/batch")
    cleaned.release()
    return spark.read.parquet(f"{run_dir}/batch")


def append_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """patient_records after appending the new, valid keys of the cleaned batch; rejected rows are written with their reason."""
    stored = patient_records(spark, tables_dir)
    accepted, rejected = constraints.append_batch(stored, _batch(spark, tables_dir))
    rejected.write.mode("overwrite").parquet(f"{new_run_dir(spark, 'append-load')}/rejected")
    return stored.unionByName(accepted.select(stored.columns))


def upsert_patient_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """patient_records with the cleaned batch merged in by patient_id; rejected rows are written with their reason."""
    merged, rejected = constraints.upsert_batch(patient_records(spark, tables_dir), _batch(spark, tables_dir))
    rejected.write.mode("overwrite").parquet(f"{new_run_dir(spark, 'upsert-patients')}/rejected")
    return merged


def patient_change_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored patient field that merging the cleaned batch overwrites, with its old and new value."""
    return change_log(patient_records(spark, tables_dir), _batch(spark, tables_dir))


def daily_merge_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean both extracts, merge them into the stored tables, and return what became of every cleaned row."""
    run_dir = new_run_dir(spark, "daily-merge")
    patients, bills = _cleaned_inputs(spark, tables_dir, run_dir)
    return merge_extracts(spark, patients, bills, patient_records(spark, tables_dir), bill_records(spark, tables_dir), run_dir)


def cascade_delete_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the purge requests: write the surviving tables, return the removed rows."""
    run_dir = new_run_dir(spark, "cascade-delete")
    removed, kept_patients, kept_bills = constraints.cascade_delete(
        purge_requests(spark, tables_dir), patient_records(spark, tables_dir), bill_records(spark, tables_dir)
    )
    removed.write.mode("overwrite").parquet(f"{run_dir}/removed")
    kept_patients.write.mode("overwrite").parquet(f"{run_dir}/patients")
    kept_bills.write.mode("overwrite").parquet(f"{run_dir}/billing")
    return spark.read.parquet(f"{run_dir}/removed")
