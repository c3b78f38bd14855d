"""The whole chain on hand-made rows: clean, conform and load, then the eight analyses."""

from __future__ import annotations

from decimal import Decimal

import pytest

from admitflow.operators import analytics, stats
from admitflow.plans.cleaning import clean_billing, clean_patients
from admitflow.plans.loading import check_load, run_load
from admitflow.sources.catalog import TableStore
from tests.handmade import raw_bills, raw_patients


@pytest.fixture(scope="module")
def cleaned(spark):
    patients = clean_patients(raw_patients(spark))
    bills = clean_billing(raw_bills(spark))
    return patients, bills


@pytest.fixture(scope="module")
def loaded(spark, cleaned):
    patients, bills = cleaned
    checks = check_load(patients.table, bills.table)
    return checks.accepted_patients.cache(), checks.accepted_bills.cache(), checks.rejects.cache()


def test_clean_patients_rows_and_fills(cleaned):
    rows = {r["patient_id"]: r for r in cleaned[0].table.collect()}
    assert sorted(rows) == ["P1", "P2", "P3", "P4", "P6", "P7"]
    assert rows["P3"]["age"] == 61.5
    assert rows["P4"]["gender"] == "Unknown" and rows["P4"]["admission_date"] is None
    assert rows["P6"]["ward"] == "Unknown"
    counters = {(m, c): v for m, c, v in cleaned[0].counters}
    assert counters[("duplicates_removed", None)] == 1
    assert counters[("numeric_filled_median", "age")] == 1
    assert counters[("categorical_filled", "admission_date")] == 2


def test_clean_billing_fill_and_caps(cleaned):
    rows = {r["bill_id"]: r for r in cleaned[1].table.collect()}
    assert len(rows) == 8
    assert rows["B4"]["treatment_cost"] == 300.0
    assert rows["B6"]["treatment_cost"] == pytest.approx(706.25)
    assert rows["B6"]["medication_cost"] == pytest.approx(70.625)
    assert rows["B6"]["total_amount"] == pytest.approx(776.875)
    assert rows["B8"]["patient_id"] == "Unknown" and rows["B8"]["payment_status"] == "Unknown"
    counters = {(m, c): v for m, c, v in cleaned[1].counters}
    assert counters[("outliers_capped", "treatment_cost")] == 1


def test_load_checks(loaded):
    patients, bills, rejects = loaded
    assert patients.count() == 6
    assert {r["patient_id"]: r["age"] for r in patients.collect()}["P3"] == 62
    b6 = [r for r in bills.collect() if r["bill_id"] == "B6"][0]
    assert (b6["treatment_cost"], b6["medication_cost"], b6["total_amount"]) == (
        Decimal("706.25"), Decimal("70.63"), Decimal("776.88"))
    assert sorted((r["record_key"], r["reason"]) for r in rejects.collect()) == [
        ("B7", "missing_parent"), ("B8", "missing_parent")]
    assert bills.count() == 6


def test_eight_analyses(loaded):
    patients, bills, _ = loaded
    q1 = [tuple(r) for r in analytics.avg_cost_by_diagnosis(patients, bills).collect()]
    assert q1 == [("Stroke", Decimal("361.25"), Decimal("419.38")), ("Asthma", Decimal("300.00"), Decimal("330.00"))]
    q2 = [(str(r[0]) if r[0] else None, r[1]) for r in analytics.monthly_admission_trends(patients).collect()]
    assert q2 == [("2025-01-01", 2), ("2025-03-01", 3), (None, 1)]
    q3 = [tuple(r) for r in analytics.top_diagnoses(patients).collect()]
    assert q3 == [("Stroke", 3, Decimal("50.00")), ("Asthma", 2, Decimal("33.33")), ("Fracture", 1, Decimal("16.67"))]
    q4 = [tuple(r) for r in analytics.payment_status_breakdown(bills).collect()]
    assert q4 == [("Pending", 3, Decimal("50.00")), ("Insurance Claimed", 2, Decimal("33.33")), ("Paid", 1, Decimal("16.67"))]
    q5 = [tuple(r) for r in analytics.avg_stay_duration_by_ward(patients).collect()]
    assert q5 == [("ICU", Decimal("6.67")), ("General", Decimal("5.00")), ("Unknown", Decimal("1.00"))]
    q6 = [(r["patient_id"], r["age"], r["total_amount"]) for r in analytics.high_risk_patients(patients, bills).collect()]
    assert q6 == [("P1", 70, Decimal("110.00")), ("P3", 62, Decimal("440.00"))]
    q7 = [tuple(r) for r in analytics.revenue_by_insurance_provider(bills).collect()]
    assert q7 == [("Alpha", Decimal("776.88")), ("Beta", Decimal("550.00"))]
    q8 = sorted(r["patient_id"] for r in analytics.patients_without_billing(patients, bills).collect())
    assert q8 == ["P4", "P6"]


def test_correlation_and_trend(loaded):
    patients, bills, _ = loaded
    corr = {(r["col_a"], r["col_b"]): r["corr"] for r in stats.correlation_matrix(stats.stay_cost_features(patients, bills)).collect()}
    assert corr[("age", "stay_duration")] == pytest.approx(0.882667, abs=1e-6)
    assert corr[("treatment_cost", "total_amount")] == pytest.approx(0.982536, abs=1e-6)
    assert corr[("age", "treatment_cost")] == pytest.approx(corr[("treatment_cost", "age")])
    trend = stats.admissions_trend(patients).collect()
    assert [r["x"] for r in trend] == [0, 1]
    assert trend[0]["slope"] == pytest.approx(1.0) and trend[0]["intercept"] == pytest.approx(2.0)
    assert trend[0]["label"] == "Jan 2025"


def test_store_load_replaces_and_counts(spark, cleaned, workdir):
    store = TableStore(spark, f"{workdir}/store", database="handmade_store")
    counts = dict(run_load(spark, cleaned[0].table, cleaned[1].table, store, f"{workdir}/quarantine").collect())
    assert counts == {"patients": 6, "billing": 6}
    again = dict(run_load(spark, cleaned[0].table, cleaned[1].table, store, f"{workdir}/quarantine").collect())
    assert again == counts
