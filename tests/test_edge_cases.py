"""Edge cases: empty tables, all-null and constant columns, single months, ties, conflicting keys.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from admitflow.operators import analytics, cleaning, constraints, outliers, stats
from admitflow.schemas import BILLING_STORED, PATIENTS_STORED


def _patients(spark, rows):
    return spark.createDataFrame(rows, PATIENTS_STORED)


def _bills(spark, rows):
    return spark.createDataFrame(rows, BILLING_STORED)


def test_analyses_on_empty_tables(spark):
    patients, bills = _patients(spark, []), _bills(spark, [])
    for name in analytics.FIXED_QUERIES:
        assert analytics.fixed_query(name, patients, bills).collect() == []
    assert dict(analytics.verify_load(patients, bills).collect()) == {"patients": 0, "billing": 0}
    corr = stats.correlation_matrix(stats.stay_cost_features(patients, bills)).collect()
    assert corr == [] or all(r["corr"] is None for r in corr)
    assert stats.admissions_trend(patients).collect() == []
    assert stats.dominant_share(bills).collect() == []


def test_all_null_and_constant_columns(spark):
    df = spark.createDataFrame([(None, 5.0), (None, 5.0), (None, 5.0)], "a double, b double")
    filled, counts = cleaning.impute_median(df, ["a", "b"])
    assert counts == {"a": 3}
    assert [r["a"] for r in filled.collect()] == [None, None, None]
    fences = outliers.iqr_fences(df, ["a", "b"])
    assert fences["a"] == (None, None, None, None)
    assert fences["b"] == (5.0, 5.0, 5.0, 5.0)
    capped, capped_counts = outliers.cap_outliers_iqr(df, ["a", "b", "missing_column"])
    assert capped_counts == {"a": 0, "b": 0, "missing_column": 0}
    assert capped.count() == 3


def test_constant_and_single_point_correlations(spark):
    feats = spark.createDataFrame(
        [(1, 10.0, 5.0, 1.0, 3.0, None), (2, 20.0, 5.0, 2.0, 3.0, None)],
        "age int, treatment_cost double, medication_cost double, total_amount double, x double, stay_duration int",
    )
    corr = {(r["col_a"], r["col_b"]): r["corr"] for r in stats.correlation_matrix(feats).collect()}
    assert len(corr) == 25
    assert corr[("age", "treatment_cost")] == 1.0
    assert corr[("age", "medication_cost")] is None
    assert corr[("medication_cost", "medication_cost")] is None
    assert corr[("stay_duration", "age")] is None
    assert corr[("age", "age")] == 1.0


def test_single_month_trend_has_no_line(spark):
    patients = _patients(spark, [("P1", "A", 50, "Male", "X", dt.date(2025, 3, 1), None, "W"),
                                 ("P2", "B", 51, "Male", "X", dt.date(2025, 3, 9), None, "W")])
    rows = stats.admissions_trend(patients).collect()
    assert len(rows) == 1 and rows[0]["label"] == "Mar 2025" and rows[0]["slope"] is None and rows[0]["fitted"] is None


def test_tie_at_top_five_cut_and_null_group(spark):
    diagnoses = ["E", "D", "C", "B", "A", "F", None]
    rows = [(f"P{i}", "n", 40, "Male", d, None, None, "W") for i, d in enumerate(diagnoses)]
    rows += [("P10", "n", 40, "Male", "Z", None, None, "W"), ("P11", "n", 40, "Male", "Z", None, None, "W")]
    top = [tuple(r) for r in analytics.top_diagnoses(_patients(spark, rows)).collect()]
    assert [t[0] for t in top] == ["Z", "A", "B", "C", "D"]
    assert top[0][2] == Decimal("22.22")


def test_low_outlier_is_raised_to_the_lower_fence(spark):
    values = [(float(v),) for v in (100, 101, 102, 103, 104, 105, 106, 107, -5000)]
    df = spark.createDataFrame(values, "v double")
    capped, counts = outliers.cap_outliers_iqr(df, ["v"])
    q1, q3, lo, hi = outliers.iqr_fences(df, ["v"])["v"]
    assert counts == {"v": 1}
    assert min(r["v"] for r in capped.collect()) == lo


def test_conflicting_rows_with_one_key(spark):
    raw = spark.createDataFrame(
        [("P1", "Ann", 30.0, "F", "X", "2025-01-01", "2025-01-02", "W"),
         ("P1", "Ann", 31.0, "F", "X", "2025-01-01", "2025-01-02", "W"),
         ("P2", "Bob", 40.0, "M", "Y", "2025-01-01", "2025-01-03", "W")],
        "patient_id string, name string, age double, gender string, diagnosis string, admission_date string, discharge_date string, ward string",
    )
    assert cleaning.dedup_exact(raw).count() == 3
    accepted, rejected = constraints.check_patients(raw)
    assert [r["patient_id"] for r in accepted.collect()] == ["P2"]
    assert sorted((r["patient_id"], r["reason"]) for r in rejected.collect()) == [("P1", "duplicate_key"), ("P1", "duplicate_key")]
