"""Laws of the cleaning, constraint and defect operators on the small and odd tables."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from admitflow.functions.missing import normalize_missing
from admitflow.operators import cleaning, constraints, defects, outliers
from admitflow.operators.cleaning import standardize_dates
from admitflow.sources.tables import bill_records, billing_raw, patient_records, patients_raw


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_dedup_is_idempotent_and_split_independent(spark, odd):
    raw = normalize_missing(patients_raw(spark, odd))
    once = cleaning.dedup_exact(raw)
    assert _rows(cleaning.dedup_exact(once)) == _rows(once)
    assert _rows(cleaning.dedup_exact(raw.repartition(7))) == _rows(once)


def test_capping_keeps_rows_and_nulls(spark, odd):
    raw = billing_raw(spark, odd)
    capped, counts = outliers.cap_outliers_iqr(raw, ["treatment_cost", "medication_cost", "total_amount"])
    assert capped.count() == raw.count()
    for c in ("treatment_cost", "medication_cost", "total_amount"):
        before = raw.where(F.col(c).isNull() | F.isnan(c)).count()
        assert capped.where(F.col(c).isNull()).count() == before
    assert all(v >= 0 for v in counts.values())


def test_mode_tie_goes_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,), ("c",)], "s string")
    filled, counts = cleaning.impute_mode(df, ["s"])
    assert counts == {"s": 1}
    assert sorted(r["s"] for r in filled.collect()) == ["a", "a", "a", "b", "b", "c"]


def test_conform_bills_rules(spark):
    # Made-up bills exercising rounding, overflow and an over-long text.
    rows = [
        ("B1", "P1", 2.675, 1.005, 5368.539999999999, "Paid", "X"),
        ("B2", "P1", 1e8, 1.0, 2.0, "Paid", "X"),
        ("B3", "P" * 51, 1.0, 1.0, 2.0, "Paid", "X"),
        ("B4", "P1", float("nan"), 1.0, 2.0, "N/A", "X"),
    ]
    df = spark.createDataFrame(rows, "bill_id string, patient_id string, treatment_cost double, medication_cost double, total_amount double, payment_status string, insurance_provider string")
    out = {r["bill_id"]: r for r in constraints.conform_bills(df).collect()}
    assert (out["B1"]["treatment_cost"], out["B1"]["medication_cost"], out["B1"]["total_amount"]) == (
        Decimal("2.68"), Decimal("1.01"), Decimal("5368.54"))
    assert out["B1"]["reject_reason"] is None
    assert out["B2"]["reject_reason"] == "overflow:treatment_cost" and out["B2"]["treatment_cost"] is None
    assert out["B3"]["reject_reason"] == "too_long:patient_id" and out["B3"]["patient_id"] is None
    assert out["B4"]["treatment_cost"] is None and out["B4"]["payment_status"] is None and out["B4"]["reject_reason"] is None


def test_conform_patients_rounds_half_to_even(spark):
    df = spark.createDataFrame([("P1", 61.5), ("P2", 62.5), ("P3", 3e10)], "patient_id string, age double")
    out = {r["patient_id"]: r for r in constraints.conform_patients(df).collect()}
    assert out["P1"]["age"] == 62 and out["P2"]["age"] == 62
    assert out["P3"]["reject_reason"] == "overflow:age"


def test_cascade_delete_law(spark, small):
    requests, patients, bills = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("purge_requests", "patient_records", "bill_records"))
    removed, kept_p, kept_b = constraints.cascade_delete(requests, patients, bills)
    n_removed = removed.groupBy("table_name").count().collect()
    counts = {r["table_name"]: r["count"] for r in n_removed}
    assert kept_p.count() + counts.get("patients", 0) == patients.count()
    assert kept_b.count() + counts.get("billing", 0) == bills.count()
    deleted = requests.where(F.col("patient_id").isNotNull()).select("patient_id").distinct()
    assert kept_b.join(deleted, "patient_id", "left_semi").count() == 0


def test_append_then_rerun_appends_nothing(spark, small):
    stored = patient_records(spark, small)
    batch = constraints.conform_patients(standardize_dates(normalize_missing(patients_raw(spark, small)), ["admission_date", "discharge_date"]))
    accepted, rejected = constraints.append_batch(stored, batch)
    after = stored.unionByName(accepted.select(stored.columns))
    assert after.select("patient_id").distinct().count() == after.count()
    again, _ = constraints.append_batch(after, batch)
    assert again.count() == 0
    assert accepted.count() + rejected.count() == batch.count()


def test_upsert_is_idempotent(spark, small):
    stored = patient_records(spark, small)
    batch = constraints.conform_patients(standardize_dates(normalize_missing(patients_raw(spark, small)), ["admission_date", "discharge_date"]))
    merged, _ = constraints.upsert_batch(stored, batch)
    merged = merged.cache()
    twice, _ = constraints.upsert_batch(merged, batch)
    assert merged.select("patient_id").distinct().count() == merged.count()
    assert _rows(twice) == _rows(merged)


def test_defect_laws(spark, small):
    patients, bills = patient_records(spark, small), bill_records(spark, small)
    n = 20
    dup = defects.inject_duplicates(patients, 5, n, "patient_id")
    assert dup.count() == patients.count()
    assert dup.distinct().count() == patients.count() - n
    assert dup.subtract(patients).count() == 0
    out = defects.inject_outliers(bills, 5, n)
    changed = out.join(bills.select("bill_id", F.col("total_amount").alias("orig")), "bill_id").where(F.col("total_amount") != F.col("orig"))
    assert changed.count() == n
    orphaned = defects.inject_orphans(bills, patients, 5, n)
    moved = orphaned.join(bills.select("bill_id", F.col("patient_id").alias("was")), "bill_id").where(~F.col("patient_id").eqNullSafe(F.col("was")))
    assert moved.count() == n
    assert moved.join(patients, "patient_id", "left_anti").count() == n
    assert orphaned.drop("patient_id").exceptAll(bills.drop("patient_id")).count() == 0
    blanks = defects.inject_nulls(patients, 5, n, "patient_id")

    def null_cells(df):
        return sum(df.agg(*[F.count_if(F.col(c).isNull()) for c in df.columns]).first())

    assert 0 < null_cells(blanks) - null_cells(patients) <= n
    assert _rows(defects.inject_nulls(patients.repartition(5), 5, n, "patient_id")) == _rows(blanks)
    mixed = defects.inject_mixed_dates(patients, 5)
    back = standardize_dates(mixed, ["admission_date", "discharge_date"])
    in_window = patients.where(F.coalesce(F.year("admission_date").between(1969, 2068), F.lit(True))
                               & F.coalesce(F.year("discharge_date").between(1969, 2068), F.lit(True)))
    assert back.join(in_window.select("patient_id"), "patient_id").exceptAll(in_window).count() == 0


def test_raw_extract_build_laws(spark, small, workdir):
    import glob

    from admitflow.plans.defect_jobs import DUPLICATE_RATE, build_raw_extracts

    patients, bills = patient_records(spark, small), bill_records(spark, small)
    dirty = build_raw_extracts(spark, patients, bills, f"{workdir}/raw", seed=7)
    n_copies = int(bills.count() * DUPLICATE_RATE)
    assert dirty.count() == bills.count()
    assert dirty.count() - dirty.distinct().count() == n_copies
    again = build_raw_extracts(spark, patients.repartition(3), bills.repartition(5), f"{workdir}/raw2", seed=7)
    assert _rows(again) == _rows(dirty)
    assert glob.glob(f"{workdir}/raw/patients_raw/part-*") and glob.glob(f"{workdir}/raw/billing_raw/part-*")
