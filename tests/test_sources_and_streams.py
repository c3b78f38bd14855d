"""Sources, sinks, stored tables and streaming restarts."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from admitflow.plans.cleaning import run_cleaning
from admitflow.schemas import BILLING_RAW
from admitflow.sources.catalog import TableExistsError, TableStore
from admitflow.sources.csv import csv_scan, csv_sink, write_csv
from admitflow.sources.tables import bill_records, billing_raw, patient_records, table_path
from admitflow.streaming import billing_accept, running_counts
from admitflow.streaming.common import StreamRun


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_csv_sink_round_trips_awkward_text(spark, workdir):
    # Made-up names with accents, tabs, quotes, commas, line breaks and padding.
    rows = [("P1", "Zoë  ", "a\tb"), ("P2", ' "Quoted", name', "x\ny"), ("P3", None, ""), ("P4", "plain", "Ünï")]
    df = spark.createDataFrame(rows, "patient_id string, name string, ward string")
    back = {r["patient_id"]: r for r in csv_sink(df, f"{workdir}/out").collect()}
    assert back["P1"]["name"] == "Zoë  " and back["P1"]["ward"] == "a\tb"
    assert back["P2"]["name"] == ' "Quoted", name' and back["P2"]["ward"] == "x\ny"
    assert back["P3"]["name"] is None
    header = open(sorted(glob.glob(f"{workdir}/out/part-*"))[0], encoding="utf-8").readline().strip()
    assert header == "patient_id,name,ward"


def test_csv_quotes_padded_text_only_where_needed(spark, workdir):
    # Made-up cells; every one must come back as it is.
    cells = [" a", "a ", "a\t", "\u00a0a", "a b", 'say "x"', "a,b", "a\nb", "a\rb", "a\r\nb", "\r", "\\", "'", "é", None, "12"]
    df = spark.createDataFrame([(i, cell, i % 2 == 0) for i, cell in enumerate(cells)], "n int, cell string, `even, or not` boolean")
    back = csv_sink(df.repartition(3), f"{workdir}/cells")
    assert sorted((int(r[0]), r[1], r[2]) for r in back.collect()) == [(i, c, str(i % 2 == 0).lower()) for i, c in enumerate(cells)]
    text = "".join(open(p, encoding="utf-8", newline="").read() for p in glob.glob(f"{workdir}/cells/part-*"))
    for line in ('0," a",true', '1,"a ",false', '2,"a\t",true', "4,a b,true", '5,"say ""x""",false', "13,é,false", "14,,true", "15,12,false"):
        assert f"\n{line}\n" in text
    assert text.startswith('n,cell,"even, or not"\n')
    alone = spark.createDataFrame([(None,), ("x",)], "c string")
    assert csv_sink(alone, f"{workdir}/alone").count() == 2


def test_csv_sink_empty_table_keeps_header(spark, workdir):
    df = spark.createDataFrame([], "patient_id string, age int")
    assert csv_sink(df, f"{workdir}/empty").count() == 0
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(f"{workdir}/empty/part-*"))
    assert text.strip() == "patient_id,age"


def test_csv_scan_maps_missing_texts(spark, odd, workdir):
    raw = billing_raw(spark, odd)
    write_csv(raw, f"{workdir}/bills")
    back = csv_scan(spark, f"{workdir}/bills", BILLING_RAW)
    from admitflow.functions.missing import normalize_missing

    assert _rows(back) == _rows(normalize_missing(raw))


def test_store_modes(spark, small, workdir):
    store = TableStore(spark, f"{workdir}/store", database="modes_store")
    store.create_tables()
    store.create_tables()
    bills = bill_records(spark, small)
    store.load(bills, "billing", "replace")
    store.load(bills, "billing", "replace")
    assert store.read("billing").count() == bills.count()
    store.load(bills, "billing", "append")
    assert store.read("billing").count() == 2 * bills.count()
    with pytest.raises(TableExistsError):
        store.load(bills, "billing", "fail")
    store.load(patient_records(spark, small), "patients", "replace")
    assert store.read("billing").count() == 0


def test_cleaning_run_writes_reports_and_reruns(spark, small, workdir):
    args = (table_path(small, "patients_raw"), table_path(small, "billing_raw"), f"{workdir}/clean")
    first = run_cleaning(spark, *args)
    counters = {(r["dataset"], r["metric"], r["column"]): r["value"] for r in first.counters.collect()}
    for ds in ("patients", "billing"):
        assert counters[(ds, "original_rows", None)] - counters[(ds, "cleaned_rows", None)] == counters[(ds, "removed_rows", None)]
    report = json.loads(open(glob.glob(f"{first.billing_report_path}/part-*")[0]).read())
    assert report["actions"]["referential_integrity"]["total_billing_records"] == counters[("billing", "cleaned_rows", None)]
    second = run_cleaning(spark, *args)
    assert _rows(second.counters) == _rows(first.counters)
    with pytest.raises(FileNotFoundError):
        run_cleaning(spark, f"{workdir}/missing", args[1], f"{workdir}/never")
    assert not os.path.exists(f"{workdir}/never")


def _split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` separate Parquet files, one per arrival, and return their paths."""
    paths = []
    for i, piece in enumerate(df.randomSplit([1.0] * parts, seed=3)):
        path = f"{folder}/arrival-{i}"
        piece.coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def _arrive(paths, inbox, upto):
    os.makedirs(inbox, exist_ok=True)
    for path in paths[:upto]:
        for part in glob.glob(f"{path}/part-*.parquet"):
            target = f"{inbox}/{os.path.basename(path)}-{os.path.basename(part)}"
            if not os.path.exists(target):
                with open(part, "rb") as src, open(target, "wb") as dst:
                    dst.write(src.read())


def test_billing_stream_restart_keeps_rows_once(spark, odd, workdir):
    raw = billing_raw(spark, odd)
    # Rows arrive again in a later file: the first arrival is repeated at the end.
    pieces = _split_into_files(raw, f"{workdir}/pieces", 3)
    pieces.append(pieces[0])
    inbox, run = f"{workdir}/inbox", StreamRun(f"{workdir}/out", f"{workdir}/ck")
    parents = spark.read.parquet(table_path(odd, "patients_raw"))
    _arrive(pieces, inbox, 2)
    billing_accept.accept_bills_stream(spark, inbox, parents, run, max_files_per_trigger=1)
    partial = billing_accept.accepted_bills(spark, run).count()
    os.makedirs(inbox, exist_ok=True)
    for i, path in enumerate(pieces[2:], start=2):
        for part in glob.glob(f"{path}/part-*.parquet"):
            with open(part, "rb") as src, open(f"{inbox}/late-{i}-{os.path.basename(part)}", "wb") as dst:
                dst.write(src.read())
    billing_accept.accept_bills_stream(spark, inbox, parents, run, max_files_per_trigger=1)
    final = billing_accept.accepted_bills(spark, run)
    from admitflow.functions.missing import normalize_missing

    expected = normalize_missing(raw).dropDuplicates().join(
        parents.select("patient_id").distinct(), "patient_id", "left_semi").select(raw.columns)
    assert 0 < partial < final.count()
    assert _rows(final) == _rows(expected)
    quarantined = billing_accept.quarantined_bills(spark, run)
    assert quarantined.where(F.col("reason").isNull()).count() == 0


def test_monthly_stream_restart_matches_batch(spark, small, workdir):
    patients = patient_records(spark, small)
    pieces = _split_into_files(patients, f"{workdir}/pieces", 3)
    inbox, run = f"{workdir}/inbox", StreamRun(f"{workdir}/out", f"{workdir}/ck")
    _arrive(pieces, inbox, 1)
    running_counts.monthly_admissions_stream(spark, inbox, run)
    _arrive(pieces, inbox, 3)
    running_counts.monthly_admissions_stream(spark, inbox, run)
    from admitflow.operators.analytics import monthly_admission_trends

    assert _rows(running_counts.monthly_admissions(spark, run)) == _rows(monthly_admission_trends(patients))


def test_counts_are_computed_by_many_tasks_and_written_as_one_file(spark, workdir):
    from pyspark import TaskContext

    task = F.udf(lambda _: TaskContext.get().taskAttemptId(), "long")
    write = running_counts._snapshot_writer(workdir, lambda batch: batch.withColumn("task", task("id")))
    write(spark.range(0, 8, 1, 4), 0)
    written = spark.read.parquet(workdir)
    assert written.select("task").distinct().count() == 4
    assert len(written.inputFiles()) == 1


def test_store_append_upsert_and_cascade(spark, small, workdir):
    from admitflow.functions.missing import normalize_missing
    from admitflow.operators.cleaning import standardize_dates
    from admitflow.operators.constraints import conform_patients
    from admitflow.plans.loading import append_to_store, cascade_delete_in_store, upsert_into_store
    from admitflow.sources.tables import patients_raw, purge_requests

    store = TableStore(spark, f"{workdir}/store", database="maintenance_store")
    store.create_tables()
    patients, bills = patient_records(spark, small), bill_records(spark, small)
    store.load(patients, "patients", "replace")
    store.load(bills, "billing", "replace")
    batch = conform_patients(standardize_dates(normalize_missing(patients_raw(spark, small)), ["admission_date", "discharge_date"]))
    before = _rows(store.read("patients"))
    rejected = append_to_store(spark, store, batch, f"{workdir}/append1")
    after = store.read("patients")
    assert after.select("patient_id").distinct().count() == after.count()
    assert set(before) <= set(_rows(after))
    append_to_store(spark, store, batch, f"{workdir}/append2")
    assert store.read("patients").count() == after.count()
    assert rejected.where(F.col("reason").isNull()).count() == 0
    upsert_into_store(spark, store, batch, f"{workdir}/upsert1")
    once = _rows(store.read("patients"))
    upsert_into_store(spark, store, batch, f"{workdir}/upsert2")
    assert _rows(store.read("patients")) == once
    removed = cascade_delete_in_store(spark, store, purge_requests(spark, small), f"{workdir}/purge")
    gone = removed.where(F.col("table_name") == "patients").select(F.col("record_key").alias("patient_id"))
    assert store.read("billing").join(gone, "patient_id", "left_semi").count() == 0
    assert store.read("patients").join(gone, "patient_id", "left_semi").count() == 0


def test_payment_status_stream_runs_continuously(spark, small, workdir):
    from admitflow.operators.analytics import payment_status_breakdown

    bills = bill_records(spark, small)
    inbox, run = f"{workdir}/inbox", StreamRun(f"{workdir}/out", f"{workdir}/ck")
    _arrive(_split_into_files(bills, f"{workdir}/pieces", 2), inbox, 2)
    query = running_counts.payment_status_stream(spark, inbox, run, every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert _rows(running_counts.payment_status_counts(spark, run)) == _rows(payment_status_breakdown(bills))


def test_payment_status_stream_restart_matches_batch(spark, small, workdir):
    from admitflow.operators.analytics import payment_status_breakdown

    bills = bill_records(spark, small)
    pieces = _split_into_files(bills, f"{workdir}/pieces", 3)
    inbox, run = f"{workdir}/inbox", StreamRun(f"{workdir}/out", f"{workdir}/ck")
    for arrived in (1, 3, 3):
        _arrive(pieces, inbox, arrived)
        running_counts.payment_status_stream(spark, inbox, run)
    assert _rows(running_counts.payment_status_counts(spark, run)) == _rows(payment_status_breakdown(bills))


def test_a_load_that_must_not_reject_leaves_the_store_alone(spark, small, workdir):
    from admitflow.plans.loading import run_load

    patients, bills = patient_records(spark, small), bill_records(spark, small)
    store = TableStore(spark, f"{workdir}/store", database="strict_store")
    store.create_tables()
    store.load(patients, "patients", "replace")
    # Every patient comes twice, so all of them break the key.
    with pytest.raises(ValueError, match="rejected"):
        run_load(spark, patients.unionByName(patients), bills, store, f"{workdir}/rejects", on_violation="fail")
    assert _rows(store.read("patients")) == _rows(patients)
    assert spark.read.parquet(f"{workdir}/rejects").count() > 0


def test_cleaning_run_from_csv_extracts_matches_parquet(spark, small, workdir):
    from admitflow.sources.tables import patients_raw

    write_csv(patients_raw(spark, small), f"{workdir}/csv/patients_raw")
    write_csv(billing_raw(spark, small), f"{workdir}/csv/billing_raw")
    from_csv = run_cleaning(spark, f"{workdir}/csv/patients_raw", f"{workdir}/csv/billing_raw", f"{workdir}/a", input_format="csv")
    from_parquet = run_cleaning(spark, table_path(small, "patients_raw"), table_path(small, "billing_raw"), f"{workdir}/b")
    assert _rows(from_csv.counters) == _rows(from_parquet.counters)
    assert _rows(spark.read.parquet(from_csv.billing_path)) == _rows(spark.read.parquet(from_parquet.billing_path))
