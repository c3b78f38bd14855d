"""The daily merge of cleaned extracts into the stored tables, and its audit trail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitflow.operators.constraints import REASON, RECORD_KEY, bill_checks, key_reasons, patient_checks, split_accepted
from admitflow.operators.joins import salted_join


def change_log(stored: DataFrame, batch: DataFrame, key: str = "patient_id") -> DataFrame:
    """Every stored field that merging a conformed batch overwrites, with its old and new value as text."""
    accepted = split_accepted(key_reasons(batch, key))[0]
    fields = [c for c in stored.columns if c != key]
    new = accepted.select(key, F.struct(*fields).alias("new"))
    changes = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), F.col(c).cast("string").alias("old_value"), F.col("new")[c].cast("string").alias("new_value")
        )
        for c in fields
    ])
    changed = F.filter(changes, lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))
    return stored.join(new, key).select(key, F.explode(changed).alias("c")).select(key, "c.*")


def _merge(spark: SparkSession, checked: DataFrame, stored: DataFrame, table: str, key: str, out: str) -> DataFrame:
    """Write the merged table and the whole rejected rows; return each checked row's outcome."""
    good = checked.where(F.col("reason").isNull())
    rows = good.select(stored.columns)
    stored.join(rows.select(key), key, "left_anti").select(stored.columns).unionByName(rows).write.mode("overwrite").parquet(f"{out}/{table}")
    checked.where(F.col("reason").isNotNull()).drop(REASON).write.mode("overwrite").parquet(f"{out}/rejected_{table}")
    held = stored.select(F.col(key), F.lit(True).alias("_held"))
    outcome = F.when(F.col("reason").isNotNull(), "rejected").when(F.col("_held"), "replaced").otherwise("inserted")
    # Rows without an id share one text as their key.
    return salted_join(checked, held, key, "left").select(
        F.lit(table).alias("table_name"), F.col(RECORD_KEY).alias("record_key"), outcome.alias("outcome"), "reason"
    )


def merge_extracts(
    spark: SparkSession, cleaned_patients: DataFrame, cleaned_bills: DataFrame, stored_patients: DataFrame, stored_bills: DataFrame, out: str
) -> DataFrame:
    """Merge both cleaned extracts into the stored tables by key; returns one outcome per cleaned row.

    Every row is checked and staged before the first merged table is written. The merged tables and the
    rejected rows go to folders under ``out``; the stored tables are only read, so running again after a
    stop gives the same result.
    """
    patient_checks(cleaned_patients).write.mode("overwrite").parquet(f"{out}/checked_patients")
    patients = spark.read.parquet(f"{out}/checked_patients")
    parents = stored_patients.select("patient_id").unionByName(patients.where(F.col("reason").isNull()).select("patient_id"))
    bill_checks(cleaned_bills, parents).write.mode("overwrite").parquet(f"{out}/checked_billing")
    bills = spark.read.parquet(f"{out}/checked_billing")
    return _merge(spark, patients, stored_patients, "patients", "patient_id", out).unionByName(
        _merge(spark, bills, stored_bills, "billing", "bill_id", out)
    )
