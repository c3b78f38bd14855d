"""Laws of the approximate variants and of the stream cleaner."""

from __future__ import annotations

from pyspark.sql import functions as F

from admitflow.plans import cleaning_jobs
from admitflow.plans.cleaning import clean_patients
from admitflow.sources.tables import billing_raw, patients_raw, table_path
from admitflow.streaming import patients_clean
from admitflow.streaming.common import StreamRun

AMOUNTS = ("treatment_cost", "medication_cost", "total_amount")


def _present(df, c):
    return df.where(F.col(c).isNotNull() & ~F.isnan(c))


def _rank_ok(values_df, c, value, p):
    n = values_df.count()
    below = values_df.where(F.col(c) < value).count()
    at_or_below = values_df.where(F.col(c) <= value).count()
    # Some copy of the value has rank (1-based) within 0.01 n of p n.
    return values_df.where(F.col(c) == value).count() > 0 and below + 1 <= p * n + 0.01 * n and at_or_below >= p * n - 0.01 * n


def test_approximate_median_fill(spark, odd):
    raw = billing_raw(spark, odd)
    filled = cleaning_jobs.impute_median_approx_job(spark, odd)
    assert filled.count() == raw.count()
    for c in AMOUNTS:
        present = _present(raw, c)
        n_missing = raw.count() - present.count()
        before = present.groupBy(c).agg(F.count(F.lit(1)).alias("before"))
        after = filled.groupBy(c).agg(F.count(F.lit(1)).alias("after"))
        grown = after.join(before, c, "left").where(F.col("after") > F.coalesce(F.col("before"), F.lit(0))).collect()
        assert len(grown) == 1
        assert grown[0]["after"] - (grown[0]["before"] or 0) == n_missing
        assert _rank_ok(present, c, grown[0][c], 0.5)


def test_approximate_fences(spark, odd):
    raw = billing_raw(spark, odd)
    for row in cleaning_jobs.iqr_fences_approx_job(spark, odd).collect():
        c = row["column_name"]
        present = _present(raw, c)
        assert _rank_ok(present, c, row["q1"], 0.25) and _rank_ok(present, c, row["q3"], 0.75)
        assert row["lower_fence"] == row["q1"] - 1.5 * (row["q3"] - row["q1"])
        outside = present.where((F.col(c) < row["lower_fence"]) | (F.col(c) > row["upper_fence"])).count()
        assert outside == row["outlier_count"]


def test_approximate_orphan_key_count(spark, odd):
    exact = cleaning_jobs.integrity_report_job(spark, odd).first()
    approx = cleaning_jobs.orphan_key_count_approx_job(spark, odd).first()
    assert approx["total_billing_records"] == exact["total_billing_records"]
    assert approx["records_without_valid_patient"] == exact["records_without_valid_patient"]
    assert abs(approx["invalid_patient_ids_found"] - exact["invalid_patient_ids_found"]) <= 0.05 * exact["invalid_patient_ids_found"]


def test_stream_clean_in_one_batch_equals_batch_clean(spark, odd, workdir):
    run = StreamRun(f"{workdir}/out", f"{workdir}/ck")
    patients_clean.clean_patients_stream(spark, table_path(odd, "patients_raw"), run)
    streamed = patients_clean.cleaned_patients(spark, run)
    batch = clean_patients(patients_raw(spark, odd)).table
    assert sorted(map(tuple, streamed.collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)


def test_stream_clean_fills_ages_from_all_batches(spark, workdir):
    schema = "patient_id string, name string, age double, gender string, diagnosis string, admission_date string, discharge_date string, ward string"
    run = StreamRun(f"{workdir}/out", f"{workdir}/ck")
    for ages in ([30.0, 40.0, 80.0], [None], [50.0, None]):
        rows = [(f"P{len(ages)}{a}", "Made Up", a, "Male", "Flu", "2025-01-02", None, "ICU") for a in ages]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{workdir}/in")
        patients_clean.clean_patients_stream(spark, f"{workdir}/in", run)
    cleaned = {r["patient_id"]: r["age"] for r in patients_clean.cleaned_patients(spark, run).collect()}
    assert cleaned["P1None"] == 40.0 and cleaned["P2None"] == 45.0
