"""Plan shape: no Python in the hot path, filters and column pruning reach the scan."""

from __future__ import annotations

from pyspark.sql import functions as F

from admitflow.operators.constraints import REASON, key_reasons
from admitflow.operators.quality import flag_orphans, integrity_counts
from admitflow.plans import analysis_jobs, cleaning_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_queries(spark, small):
    for job in (analysis_jobs.avg_cost_by_diagnosis_job, analysis_jobs.high_risk_patients_job,
                cleaning_jobs.standardize_dates_job, cleaning_jobs.orphan_rows_job, cleaning_jobs.impute_flag_job):
        plan = _plan(job(spark, small))
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark, small):
    plan = _plan(analysis_jobs.revenue_by_insurance_provider_job(spark, small))
    assert "PushedFilters: [IsNotNull(payment_status), EqualTo(payment_status,Insurance Claimed)]" in plan
    assert "ReadSchema: struct<total_amount:decimal(10,2),payment_status:string,insurance_provider:string>" in plan


def test_bills_are_aggregated_before_the_join(spark, small):
    plan = _plan(analysis_jobs.avg_cost_by_diagnosis_job(spark, small))
    join_at = plan.find("Join")
    # Plans are printed from the result down to the scans.
    assert join_at != -1
    assert "partial_sum" in plan[join_at:]


def test_no_job_plans_python_code(spark, small):
    from admitflow.__main__ import available_jobs

    for name, job in available_jobs().items():
        df = job(spark, small)
        df.write.format("noop").mode("overwrite").save()
        plan = _plan(df)
        for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert node not in plan, f"{name} runs Python code: {node}"


def test_repeated_keys_are_counted_before_the_join_with_the_rows_is_planned(spark):
    rows = spark.createDataFrame([("P1", None), ("P1", None), ("P2", None), (None, None)], f"patient_id string, {REASON} string")
    checked = key_reasons(rows, "patient_id")
    assert "HashAggregate" not in _plan(checked)
    found = sorted((r["patient_id"] or "", r["reason"]) for r in checked.where("reason IS NOT NULL").collect())
    assert found == [("", "null_key"), ("P1", "duplicate_key"), ("P1", "duplicate_key")]


def test_invalid_references_are_counted_without_moving_them(spark):
    bills = spark.createDataFrame([("P1",), ("P2",), ("P2",), ("P3",), (None,), ("NA",)], "patient_id string")
    flagged = flag_orphans(bills, spark.createDataFrame([("P1",)], "patient_id string")).localCheckpoint()
    counts = integrity_counts(flagged)
    assert "hashpartitioning" not in _plan(counts)
    assert tuple(counts.first()) == (6, 5, 3)
