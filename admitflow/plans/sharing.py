"""Export of patients and their bills for people who must not learn who the patients are.

Names, ids and full dates are left out. Age group, gender and admission year could still single a patient
out, so patients are withheld unless at least ``k`` of them share all three. A keyed hash of the patient id
ties bills to patients; without the secret it can be neither reversed nor recomputed.
"""

from __future__ import annotations

import hmac
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admitflow.operators.joins import salted_join
from admitflow.session import new_run_dir
from admitflow.sources.json_report import write_json_report
from admitflow.sources.tables import bill_records, patient_records
from admitflow.sources.writes import write_counted

TRAITS = ("age_group", "gender", "admission_year")


def keyed_hash(value: Column, secret: bytes) -> Column:
    """HMAC-SHA256 of a text as hex, null for null.

    It runs in Python because a secret given to a built-in function would stand in query plans and event logs.
    """

    @F.pandas_udf("string")
    def person_key(values: pd.Series) -> pd.Series:
        return values.map(lambda v: hmac.digest(secret, v.encode(), "sha256").hex(), na_action="ignore")

    return person_key(value)


def shareable_patients(patients: DataFrame, k: int = 10) -> DataFrame:
    """Patients whose traits at least ``k`` rows share, with their id; missing traits count as equal."""
    decade = F.floor(F.col("age") / 10).cast("int") * 10
    age_group = F.when(F.col("age") >= 90, "90+").when(F.col("age") >= 0, F.concat_ws("-", decade, decade + 9))
    described = patients.select(
        "patient_id", age_group.alias("age_group"), "gender", F.year("admission_date").alias("admission_year"),
        "diagnosis", "ward", F.datediff("discharge_date", "admission_date").alias("stay_days"),
    ).withColumn("traits", F.to_json(F.struct(*TRAITS)))
    common = described.groupBy("traits").count().where(F.col("count") >= k).select("traits")
    return salted_join(described, common, "traits", "left_semi").drop("traits")


def export_deidentified(patients: DataFrame, bills: DataFrame, out_dir: str, secret: bytes, k: int = 10) -> DataFrame:
    """Write shareable patients, their bills and a count of withheld patients under ``out_dir``; return the patients.

    Both tables are sorted by ``person_key``, so that the order of rows doesn't give away the stored order.
    Bills of withheld or unknown patients are left out. The same secret gives a patient the same key in every
    export, and running again after a stop replaces all outputs.
    """
    spark = patients.sparkSession
    released = shareable_patients(patients, k)
    people = released.withColumn("person_key", keyed_hash(F.col("patient_id"), secret))
    shared = people.select("person_key", *TRAITS, "diagnosis", "ward", "stay_days").orderBy("person_key")
    count = write_counted(shared, f"{out_dir}/patients")

    details = [c for c in bills.columns if c not in ("bill_id", "patient_id")]
    owners = people.select("patient_id", "person_key")
    salted_join(bills, owners, "patient_id").select("person_key", *details).orderBy("person_key", *details).write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/bills")

    total = patients.count()
    write_json_report(spark, {"patients": total, "released": count, "withheld": total - count, "k": k}, f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/patients")


def deidentified_export_job(spark: SparkSession, tables_dir: str, k: int = 10, secret: bytes | None = None) -> DataFrame:
    """The exported patients. Without a secret a new one is drawn, so keys then differ from run to run."""
    out_dir = new_run_dir(spark, "deidentified-export")
    return export_deidentified(
        patient_records(spark, tables_dir), bill_records(spark, tables_dir), out_dir, secret or secrets.token_bytes(32), k
    )
