"""Ingest raw bills as they arrive: accept bills of known patients, quarantine the rest.

Missing-value texts and NaN become null. Rows are deduplicated across the whole stream by a
streaming aggregate over the whole row (its state lives in the checkpoint, partitioned over
executors, and copies are combined map-side before any shuffle), so a row arriving again in the same
or any later batch is kept once. Each micro-batch of distinct rows is then checked
against the set of known patient ids and written to the accepted or the quarantine folder of its
batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admitflow.functions.missing import normalize_missing
from admitflow.operators.joins import salted_join
from admitflow.schemas import BILLING_RAW
from pyspark.sql.streaming import StreamingQuery

from admitflow.streaming.common import StreamRun, read_batches, read_stream, start, write_batch

QUARANTINE_SCHEMA = T.StructType(list(BILLING_RAW.fields) + [T.StructField("reason", T.StringType())])


def accept_bills_stream(
    spark: SparkSession,
    bills_path: str,
    parents: DataFrame,
    run: StreamRun,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest the bills arriving in ``bills_path``: everything available, then stop (the default), or
    continuously with trigger interval ``every``. Safe to call again with the same run paths."""
    stream = normalize_missing(read_stream(spark, bills_path, max_files_per_trigger, BILLING_RAW).select(BILLING_RAW.fieldNames()))
    # Cross-batch deduplication as a streaming aggregate over the whole row: copies are combined
    # map-side before the shuffle, and the state keeps each distinct row with the timestamp of the
    # micro-batch that first saw it and of the latest one (fixed per batch, restored on replay). In
    # update mode a row is new exactly when the two are equal.
    distinct_rows = (
        stream.withColumn("_seen", F.current_timestamp())
        .groupBy(*BILLING_RAW.fieldNames())
        .agg(F.min("_seen").alias("_first_seen"), F.max("_seen").alias("_last_seen"))
    )
    known = (
        parents.where(F.col("patient_id").isNotNull()).select("patient_id").distinct().withColumn("_known", F.lit(True))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Inside a micro-batch the join is an ordinary batch join: adaptive execution applies, and a
        # patient carrying many bills is salted. No broadcast is forced on the growing parent set.
        first_time = batch.where(F.col("_first_seen") == F.col("_last_seen")).select(BILLING_RAW.fieldNames()).persist()
        checked = salted_join(first_time, known, "patient_id", "left")
        reason = F.when(F.col("patient_id").isNull(), F.lit("missing_patient_id")).when(
            F.col("_known").isNull(), F.lit("unknown_patient")
        )
        labelled = checked.select(*BILLING_RAW.fieldNames(), reason.alias("reason")).persist()
        write_batch(labelled.where(F.col("reason").isNull()).drop("reason"), run.path("accepted"), batch_id)
        write_batch(labelled.where(F.col("reason").isNotNull()), run.path("quarantine"), batch_id)
        labelled.unpersist()
        first_time.unpersist()

    writer = (
        distinct_rows.writeStream.outputMode("update").foreachBatch(handle)
        .option("checkpointLocation", run.checkpoint)
    )
    return start(writer, every)


def accepted_bills(spark: SparkSession, run: StreamRun) -> DataFrame:
    return read_batches(spark, run.path("accepted"), BILLING_RAW).select(BILLING_RAW.fieldNames())


def quarantined_bills(spark: SparkSession, run: StreamRun) -> DataFrame:
    return read_batches(spark, run.path("quarantine"), QUARANTINE_SCHEMA).select(QUARANTINE_SCHEMA.fieldNames())


def _normalized(col: str, numeric: bool) -> str:
    from admitflow.functions import sql_text as q

    return q.number_or_null(col) if numeric else q.text_or_null(col)


# Reference SQL (DuckDB): the final accepted rows, as if all input had arrived in one batch.
ACCEPTED_BILLS_SQL = (
    "SELECT DISTINCT * FROM (SELECT "
    + ", ".join(
        f"{_normalized(c, c in ('treatment_cost', 'medication_cost', 'total_amount'))} AS {c}"
        for c in ("bill_id", "patient_id", "treatment_cost", "medication_cost", "total_amount", "payment_status", "insurance_provider")
    )
    + " FROM billing_raw) b WHERE b.patient_id IN (SELECT patient_id FROM patients_raw WHERE patient_id IS NOT NULL)"
)
