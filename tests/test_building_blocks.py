"""Order statistics, salted joins, dates and rounding, checked against brute force on built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from admitflow.functions.dates import date_form, parse_mixed_date
from admitflow.functions.rounding import round_ratio
from admitflow.operators.joins import salted_join
from admitflow.operators import order_stats
from admitflow.operators.order_stats import approx_quantiles, exact_quantiles, with_running_weight


def test_running_weight_gives_every_position_once(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("v"), "id")
    rows = with_running_weight(df, ["v", "id"], partitions=7).collect()
    positions = sorted(r["cum_weight"] for r in rows)
    assert positions == list(range(1, 5001))
    by_value = sorted(rows, key=lambda r: (r["v"], r["id"]))
    assert [r["cum_weight"] for r in by_value] == list(range(1, 5001))


@pytest.mark.parametrize("few,accuracy", [(1, 10000), (10**9, 10000), (10**9, 50), (20, 50)])
def test_exact_quantiles_match_numpy(spark, few, accuracy):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.integers(0, 50, 400).astype(float), [np.nan] * 5, [1000.0] * 3])
    rows = [(float(v) if not np.isnan(v) else float("nan"), None if i % 17 == 0 else float(v) * 2) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "a double, b double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = exact_quantiles(df, ["a", "b"], probs, accuracy=accuracy, few=few)
    a = np.array([r[0] for r in rows if not np.isnan(r[0])])
    b = np.array([r[1] for r in rows if r[1] is not None and not np.isnan(r[1])])
    assert got["a"] == pytest.approx(list(np.quantile(a, probs)))
    assert got["b"] == pytest.approx(list(np.quantile(b, probs)))


def test_exact_quantiles_heavy_value(spark):
    # One value carries most rows, so brackets hold few distinct values but huge counts.
    rows = [(7.0,)] * 3000 + [(float(i),) for i in range(200)]
    df = spark.createDataFrame(rows, "a double")
    values = np.array([r[0] for r in rows])
    for few in (10, 10**9):
        got = exact_quantiles(df, ["a"], [0.1, 0.5, 0.99], accuracy=100, few=few)
        assert got["a"] == pytest.approx(list(np.quantile(values, [0.1, 0.5, 0.99])))


def test_exact_quantiles_empty_column(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "a double")
    assert exact_quantiles(df, ["a"], [0.5], few=1) == {"a": [None]}
    assert exact_quantiles(df, ["a"], [0.5]) == {"a": [None]}


def test_exact_quantiles_do_without_slowly_merged_sketches(spark, monkeypatch):
    # One task merges the sketches of all others; those of percentile_approx keep it busy while the rest wait.
    monkeypatch.setattr(order_stats.F, "percentile_approx", None)
    df = spark.range(1000).select(F.col("id").cast("double").alias("a"))
    for few in (1, 10**9):
        assert exact_quantiles(df, ["a"], [0.25, 0.5], few=few) == {"a": [249.75, 499.5]}


def test_approx_quantile_rank_within_tolerance(spark):
    df = spark.range(0, 20000).select((F.col("id") % 9973).cast("double").alias("v"))
    median = approx_quantiles(df, ["v"], [0.5])["v"][0]
    below = df.where(F.col("v") <= median).count()
    assert abs(below - 10000) <= 0.01 * 20000 + 2


@pytest.mark.parametrize("few", [1, 100_000])
def test_lowest_values_match_a_sort(spark, monkeypatch, few):
    monkeypatch.setattr(order_stats, "FEW_VALUES", few)
    df = spark.range(3000).select(F.when(F.col("id") % 7 > 0, F.xxhash64(F.col("id") % 2500)).alias("h"))
    values = sorted(r["h"] for r in df.collect() if r["h"] is not None)
    places = [1, 2, 900, len(values), len(values) + 1, 0]
    assert order_stats.lowest_values(df, F.col("h"), places) == [*[values[n - 1] for n in places[:4]], None, None]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, how):
    # One key holds most probe rows; null keys and a key missing on the build side are included.
    probe = spark.createDataFrame(
        [("hot", i) for i in range(300)] + [("a", 1), ("b", 2), (None, 3), ("zz", 4)], "k string, v int"
    )
    build = spark.createDataFrame([("hot", "H"), ("a", "A"), ("b", "B"), ("c", "C")], "k string, w string")
    plain = sorted(map(tuple, probe.join(build, "k", how).collect()), key=repr)
    columns = probe.join(build, "k", how).columns
    for hot_rows in (10, 1, 10**9):
        salted = salted_join(probe, build, "k", how, hot_rows=hot_rows, salt_buckets=8, sample_fraction=1.0)
        assert sorted(map(tuple, salted.select(columns).collect()), key=repr) == plain


def test_salted_join_with_many_hot_keys(spark):
    probe = spark.createDataFrame([(f"k{i % 5}", i) for i in range(200)] + [(None, -1)], "k string, v int")
    build = spark.createDataFrame([(f"k{i}", i) for i in range(4)], "k string, w int")
    for how in ("inner", "left_anti"):
        plain = sorted(map(tuple, probe.join(build, "k", how).collect()), key=repr)
        salted = salted_join(probe, build, "k", how, hot_rows=5, salt_buckets=4, sample_fraction=1.0)
        assert sorted(map(tuple, salted.select(probe.join(build, "k", how).columns).collect()), key=repr) == plain


def test_mixed_dates_edge_cases(spark):
    cases = [
        ("2025-01-05", dt.date(2025, 1, 5), "yyyy-MM-dd"),
        ("01/31/2025", dt.date(2025, 1, 31), "MM/dd/yyyy"),
        ("05-Feb-25", dt.date(2025, 2, 5), "dd-MMM-yy"),
        ("05-Feb-99", dt.date(1999, 2, 5), "dd-MMM-yy"),
        ("05-Feb-69", dt.date(1969, 2, 5), "dd-MMM-yy"),
        ("05-Feb-68", dt.date(2068, 2, 5), "dd-MMM-yy"),
        ("05-FEB-25", None, "unreadable"),
        ("2025-13-45", None, "unreadable"),
        ("2025-02-30", None, "unreadable"),
        (" 2025-01-05", None, "unreadable"),
        ("2025-01-05 ", None, "unreadable"),
        ("1/31/2025", None, "unreadable"),
        ("Unknown", None, "unreadable"),
        ("TBD", None, "unreadable"),
        ("N/A", None, "missing"),
        ("", None, "missing"),
        (None, None, "missing"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "s string")
    got = df.select(parse_mixed_date(F.col("s")).alias("d"), date_form(F.col("s")).alias("f")).collect()
    assert [(r["d"], r["f"]) for r in got] == [(c[1], c[2]) for c in cases]


def test_round_ratio_halves_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (5, 1000), (-5, 1000), (2, 3), (1, 0), (None, 4)], "n long, d long")
    got = df.select(round_ratio(F.col("n"), F.col("d"), 2, "decimal(10,2)").alias("r")).collect()
    assert [r["r"] for r in got] == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.01"), Decimal("-0.01"), Decimal("0.67"), None, None]
