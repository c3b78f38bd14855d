"""The export without names and ids: who is withheld, what links patients to bills, and what is left out."""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import functions as F

from admitflow.plans.sharing import TRAITS, export_deidentified
from admitflow.sources.tables import bill_records, patient_records
from tests.oracle import duckdb_rows, same_rows

# Reference SQL (DuckDB): what is released of each patient, but for the key.
RELEASED_SQL = """
WITH described AS (
  SELECT CASE WHEN age >= 90 THEN '90+' WHEN age >= 0 THEN (age // 10 * 10) || '-' || (age // 10 * 10 + 9) END AS age_group,
         gender, year(admission_date) AS admission_year, diagnosis, ward, date_diff('day', admission_date, discharge_date) AS stay_days
  FROM patient_records)
SELECT * FROM described QUALIFY count(*) OVER (PARTITION BY age_group, gender, admission_year) >= {k}
"""


def test_released_patients_match_reference_sql(spark, small, odd, workdir):
    for name, tables, k in (("small", small, 10), ("odd", odd, 3)):
        out = f"{workdir}/{name}"
        patients = patient_records(spark, tables)
        shared = export_deidentified(patients, bill_records(spark, tables), out, b"made up for this test", k)
        _, expected = duckdb_rows(tables, RELEASED_SQL.format(k=k))
        ok, message = same_rows(shared.drop("person_key").collect(), expected, ordered=False)
        assert ok, message
        assert 0 < shared.count() < patients.count()
        assert shared.groupBy(*TRAITS).count().where(F.col("count") < k).count() == 0
        report = spark.read.json(f"{out}/report").first()
        assert (report.released, report.withheld) == (shared.count(), patients.count() - shared.count())


def test_keys_tie_bills_to_patients_and_follow_the_secret(spark, workdir):
    """Made-up rows: three patients alike, one alone in their group, and a bill of nobody."""
    patients = spark.createDataFrame(
        [("P1", 30), ("P2", 39), ("P3", 35), ("P4", 95)], "patient_id string, age int"
    ).selectExpr("patient_id", "age", "'x' gender", "date'2025-01-09' admission_date", "date'2025-01-07' discharge_date", "'d' diagnosis", "'w' ward")
    bills = spark.createDataFrame([("B1", "P1", 5), ("B2", "P1", 5), ("B3", "P4", 7), ("B4", None, 9)], "bill_id string, patient_id string, total_amount int")
    shared = export_deidentified(patients, bills, workdir, b"one", k=3).collect()
    key = {p: hmac.new(b"one", p.encode(), hashlib.sha256).hexdigest() for p in ("P1", "P2", "P3")}
    assert [r.person_key for r in shared] == sorted(key.values())
    assert {(r.age_group, r.admission_year, r.stay_days) for r in shared} == {("30-39", 2025, -2)}
    exported = spark.read.parquet(f"{workdir}/bills")
    assert exported.columns == ["person_key", "total_amount"]
    assert exported.collect() == [(key["P1"], 5)] * 2
    other = export_deidentified(patients, bills, f"{workdir}/other", b"two", k=3).collect()
    assert not {r.person_key for r in other} & set(key.values())
    assert export_deidentified(patients.limit(0), bills, f"{workdir}/none", b"one").count() == 0
