"""Counts kept up to date while records arrive: admissions per month, bills per payment status.

Both are complete-mode streaming aggregates. Their state has one row per month or per status, so it
is bounded by the calendar or the status list, not by the data; no watermark is set because a late,
back-filled record must still count. After every batch the full current table is written as one file
beside the previous one, which stays until the next batch, so readers always find complete counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admitflow.functions.rounding import round_ratio
from admitflow.schemas import BILLING_STORED, PATIENTS_STORED
from pyspark.sql.streaming import StreamingQuery

from admitflow.streaming.common import StreamRun, read_stream, start


def _snapshot_writer(folder: str, finish):
    def handle(batch: DataFrame, batch_id: int) -> None:
        # The counts are shuffled into one file: merging partitions would make one task hold the state of all.
        counts = finish(batch).withColumn("_batch", F.lit(batch_id)).repartition(1)
        counts.write.mode("overwrite").parquet(f"{folder}/slot={batch_id % 2}")

    return handle


def _latest(spark: SparkSession, folder: str) -> DataFrame:
    """The counts of the newest batch that was written."""
    written = spark.read.parquet(folder)
    newest = written.select(F.max("_batch")).scalar()
    return written.where(F.col("_batch") == newest).drop("_batch", "slot")


def monthly_admissions_stream(
    spark: SparkSession, patients_path: str, run: StreamRun,
    max_files_per_trigger: int | None = None, every: str | None = None,
) -> StreamingQuery:
    """Admissions per calendar month (null month for undated ones), kept current as records arrive."""
    stream = read_stream(spark, patients_path, max_files_per_trigger, PATIENTS_STORED)
    counts = stream.groupBy(F.trunc("admission_date", "month").alias("admission_month")).agg(
        F.count(F.lit(1)).alias("admissions_count")
    )
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_snapshot_writer(run.path("monthly"), lambda b: b))
        .option("checkpointLocation", run.checkpoint)
    )
    return start(writer, every)


def monthly_admissions(spark: SparkSession, run: StreamRun) -> DataFrame:
    return _latest(spark, run.path("monthly")).orderBy(F.col("admission_month").asc_nulls_last())


def _with_percentage(batch: DataFrame) -> DataFrame:
    total = batch.select(F.sum("status_count")).scalar()
    return batch.select(
        "payment_status",
        "status_count",
        round_ratio(F.col("status_count") * 100, total, 2, T.DecimalType(5, 2)).alias("percentage"),
    )


def payment_status_stream(
    spark: SparkSession, bills_path: str, run: StreamRun,
    max_files_per_trigger: int | None = None, every: str | None = None,
) -> StreamingQuery:
    """Bills and share per payment status, kept current as bills arrive."""
    stream = read_stream(spark, bills_path, max_files_per_trigger, BILLING_STORED)
    counts = stream.groupBy("payment_status").agg(F.count(F.lit(1)).alias("status_count"))
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_snapshot_writer(run.path("status_counts"), _with_percentage))
        .option("checkpointLocation", run.checkpoint)
    )
    return start(writer, every)


def payment_status_counts(spark: SparkSession, run: StreamRun) -> DataFrame:
    return _latest(spark, run.path("status_counts")).orderBy(
        F.col("status_count").desc(), F.col("payment_status").asc_nulls_last()
    )
