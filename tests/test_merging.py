"""The daily merge, its audit trail, rejected rows, and store maintenance that is stopped and run again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from admitflow.operators import defects, quality, stats
from admitflow.operators.cleaning import impute_median
from admitflow.operators.joins import salted_join
from admitflow.plans import cleaning_jobs, loading_jobs
from admitflow.plans.loading import cascade_delete_in_store, upsert_into_store
from admitflow.sources.catalog import TableStore
from admitflow.sources.tables import bill_records, patient_records, purge_requests


def test_daily_merge_names_every_cleaned_row_once(spark, odd):
    outcomes = loading_jobs.daily_merge_run_job(spark, odd).persist()
    patients = cleaning_jobs.clean_patients_job(spark, odd)
    bills = cleaning_jobs.clean_billing_job(spark, odd)
    counts = {r["table_name"]: r["count"] for r in outcomes.groupBy("table_name").count().collect()}
    assert counts == {"patients": patients.count(), "billing": bills.count()}
    assert outcomes.where("(outcome = 'rejected') <> (reason is not null)").count() == 0


def test_change_log_turns_stored_rows_into_merged_ones(spark, small):
    stored = patient_records(spark, small)
    log = loading_jobs.patient_change_log_job(spark, small)
    merged = loading_jobs.upsert_patient_records_job(spark, small)
    fields = [c for c in stored.columns if c != "patient_id"]
    new = log.groupBy("patient_id").agg(F.map_from_entries(F.collect_list(F.struct("column_name", F.struct("new_value")))).alias("m"))
    applied = stored.join(new, "patient_id", "left").select(
        "patient_id",
        *[F.when(F.array_contains(F.map_keys("m"), c), F.col("m")[c]["new_value"]).otherwise(F.col(c).cast("string")).alias(c) for c in fields],
    )
    want = merged.join(stored.select("patient_id"), "patient_id", "left_semi")
    want = want.select("patient_id", *[F.col(c).cast("string").alias(c) for c in fields])
    assert log.count() > 0
    assert applied.exceptAll(want).count() == 0


def test_invalid_patient_ids_add_up_to_the_integrity_counts(spark, small):
    ids = cleaning_jobs.invalid_patient_ids_job(spark, small).collect()
    counts = {r["metric"]: r["value"] for r in cleaning_jobs.cleaning_report_job(spark, small).collect()}
    assert len(ids) == counts["invalid_patient_ids_found"]
    assert sum(r["bill_count"] for r in ids) == counts["records_without_valid_patient"]


@pytest.mark.parametrize("stop_at", [1, 2])
def test_a_stopped_delete_can_run_again(spark, small, workdir, monkeypatch, stop_at):
    store = TableStore(spark, f"{workdir}/store", database=f"stopped_delete_{stop_at}")
    store.create_tables()
    store.load(patient_records(spark, small), "patients")
    store.load(bill_records(spark, small), "billing")
    publish, calls = TableStore.publish, []

    def stopping(self, df, name):
        calls.append(name)
        if len(calls) == stop_at:
            raise KeyboardInterrupt
        publish(self, df, name)

    monkeypatch.setattr(TableStore, "publish", stopping)
    with pytest.raises(KeyboardInterrupt):
        cascade_delete_in_store(spark, store, purge_requests(spark, small), f"{workdir}/delete")
    monkeypatch.setattr(TableStore, "publish", publish)
    removed = cascade_delete_in_store(spark, store, purge_requests(spark, small), f"{workdir}/delete")
    assert sorted(removed.collect()) == sorted(loading_jobs.cascade_delete_job(spark, small).collect())
    gone = purge_requests(spark, small).select("patient_id").distinct()
    for name, table in (("patients", patient_records(spark, small)), ("billing", bill_records(spark, small))):
        assert store.read(name).exceptAll(table.join(gone, "patient_id", "left_anti").select(table.columns)).count() == 0
        assert store.read(name).count() == table.join(gone, "patient_id", "left_anti").count()


def test_an_upsert_run_twice_changes_nothing_more(spark, small, workdir):
    store = TableStore(spark, f"{workdir}/store", database="repeated_upsert")
    store.create_tables()
    store.load(patient_records(spark, small).limit(50), "patients")
    batch = patient_records(spark, small).withColumn("reject_reason", F.lit(None).cast("string"))
    upsert_into_store(spark, store, batch, f"{workdir}/one")
    upsert_into_store(spark, store, batch, f"{workdir}/two")
    assert store.read("patients").count() == patient_records(spark, small).count()


def test_rows_without_a_key_are_spread(spark):
    probe = spark.range(4000).select("id", F.lit(None).cast("string").alias("k"))
    build = spark.createDataFrame([("a", 1)], "k string, v int")
    joined = salted_join(probe, build.hint("shuffle_merge"), "k", "left")
    assert joined.count() == 4000
    assert joined.select(F.spark_partition_id()).distinct().count() > 1


def test_edge_clauses(spark):
    nan = spark.createDataFrame([(1, float("nan")), (2, None)], "id int, x double")
    assert [r.x for r in impute_median(nan, ["x"])[0].collect()] == [None, None]
    none = spark.createDataFrame([], ", ".join(f"{c} double" for c in stats.FEATURE_COLUMNS))
    matrix = stats.correlation_matrix(none).collect()
    assert len(matrix) == 25
    assert {r["corr"] for r in matrix} == {None}
    with pytest.raises(ValueError, match="copies need"):
        defects.inject_duplicates(spark.range(10), 1, 7, "id")
    empty = spark.createDataFrame([], "patient_id string")
    assert quality.integrity_report(empty, empty).first()["total_billing_records"] == 0
