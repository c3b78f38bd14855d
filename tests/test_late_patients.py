"""Patients who arrive after a load, and the quarantined bills that waited for them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from admitflow.plans import loading_jobs
from admitflow.plans.loading import QUARANTINE_DDL, load_late_patients
from admitflow.sources.catalog import TableStore
from admitflow.sources.tables import patient_records


def test_late_patients_release_their_bills(spark, small, workdir):
    outcomes, store, quarantine = loading_jobs.load_then_late_patients(spark, small, f"{workdir}/run-late")
    rejects = loading_jobs.load_rejects_job(spark, small).persist()
    loaded = outcomes.where("outcome = 'loaded'").count()
    assert outcomes.count() == rejects.where("reason = 'missing_parent'").count()
    before = {r["table_name"]: r["row_count"] for r in loading_jobs.load_run_job(spark, small).collect()}
    assert store.read("billing").count() == before["billing"] + loaded
    orphans = store.read("billing").where("patient_id is not null").join(store.read("patients"), "patient_id", "left_anti")
    assert orphans.count() == 0
    assert quarantine.read("rejects").count() == rejects.count() - loaded
    again = load_late_patients(spark, patient_records(spark, small), store, quarantine, f"{workdir}/again")
    assert again.where("outcome = 'loaded'").count() == 0


@pytest.mark.parametrize("stop_at", ["patients", "billing", "rejects"])
def test_a_stopped_run_loads_no_bill_twice(spark, workdir, monkeypatch, stop_at):
    """Made-up rows: P2 is stored, P1 comes late, P9 never comes."""
    store = TableStore(spark, f"{workdir}/store", database=f"late_{stop_at}")
    store.create_tables()
    quarantine = TableStore(spark, f"{workdir}/quarantine", f"late_{stop_at}_held", QUARANTINE_DDL, {})
    quarantine.create_tables()
    people = spark.createDataFrame(
        [("P1", "new"), ("P2", "changed")], "patient_id string, name string"
    ).selectExpr("patient_id", "name", "1 age", "'x' gender", "'x' diagnosis", "date'2025-01-01' admission_date", "null discharge_date", "'x' ward")
    store.load(people.where("patient_id = 'P2'").withColumn("name", F.lit("kept")), "patients")
    held = spark.createDataFrame(
        [("B1", "P1", "missing_parent"), ("B2", "P9", "missing_parent"), ("B3", "P1", "type"), (None, "P1", "null_key")],
        "bill_id string, patient_id string, reason string",
    ).selectExpr(
        "'billing' table_name", "bill_id record_key", "reason",
        "struct(bill_id, patient_id, 1 treatment_cost, 1 medication_cost, 2 total_amount, 'Paid' payment_status, 'x' insurance_provider) bill",
    )
    quarantine.publish(held, "rejects")
    load, publish = TableStore.load, TableStore.publish

    def stopping_load(self, df, name, mode="replace"):
        load(self, df, name, mode)
        if name == stop_at:
            raise KeyboardInterrupt

    def stopping_publish(self, df, name):
        if name == stop_at:
            raise KeyboardInterrupt
        publish(self, df, name)

    monkeypatch.setattr(TableStore, "load", stopping_load)
    monkeypatch.setattr(TableStore, "publish", stopping_publish)
    with pytest.raises(KeyboardInterrupt):
        load_late_patients(spark, people, store, quarantine, f"{workdir}/one")
    monkeypatch.setattr(TableStore, "load", load)
    monkeypatch.setattr(TableStore, "publish", publish)
    outcomes = load_late_patients(spark, people, store, quarantine, f"{workdir}/two")
    assert sorted(outcomes.collect()) == [("B1", "P1", "loaded"), ("B2", "P9", "waiting")]
    assert [r.bill_id for r in store.read("billing").collect()] == ["B1"]
    assert sorted((r.patient_id, r.name) for r in store.read("patients").collect()) == [("P1", "new"), ("P2", "kept")]
    assert {r.record_key for r in quarantine.read("rejects").collect()} == {"B2", "B3", None}
