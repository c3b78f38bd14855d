"""Clean raw admissions as they arrive: copies dropped, gaps filled, dates parsed, dateless rows dropped.

Copies are dropped across the whole stream by a streaming aggregate over the whole row (combined
map-side, state in the checkpoint). A missing age takes the exact median of all ages seen so far: each
batch writes how often every age has occurred, a table as short as the list of ages, and the next one adds
to it. Missing text becomes 'Unknown'; the three date forms are parsed and rows left with no date are
dropped. Each batch is written to its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from admitflow.functions.missing import UNKNOWN, normalize_missing
from admitflow.operators.cleaning import drop_dateless_rows, fill_values, standardize_dates
from admitflow.schemas import DATE_COLUMNS, PATIENT_TEXT_COLUMNS, PATIENTS_RAW
from admitflow.streaming.common import BATCH_COLUMN, StreamRun, read_batches, read_stream, start, write_batch

CLEAN_SCHEMA = "patient_id string, name string, age double, gender string, diagnosis string, admission_date date, discharge_date date, ward string"


def count_ages(batch: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Add the ages of a micro-batch to those of all before it; a replay of the batch counts it once."""
    ages = batch.where(F.col("age").isNotNull()).groupBy("age").agg(F.count("*").alias("n"))
    earlier = read_batches(batch.sparkSession, f"{folder}/{BATCH_COLUMN}={batch_id - 1}", "age double, n long")
    write_batch(ages.unionByName(earlier).groupBy("age").agg(F.sum("n").alias("n")).coalesce(1), folder, batch_id)
    return read_batches(batch.sparkSession, f"{folder}/{BATCH_COLUMN}={batch_id}", "age double, n long")


def clean_patients_batch(batch: DataFrame, ages: DataFrame) -> DataFrame:
    """Fill and parse one micro-batch of distinct raw admissions; ``ages`` counts all ages seen so far."""
    median = ages.agg(F.percentile("age", 0.5, F.col("n"))).scalar()
    fills = {c: UNKNOWN for c in ("patient_id", *PATIENT_TEXT_COLUMNS)}
    if median is not None:
        fills["age"] = median
    filled = fill_values(batch, fills)
    return drop_dateless_rows(standardize_dates(filled, list(DATE_COLUMNS)), list(DATE_COLUMNS))


def clean_patients_stream(
    spark: SparkSession, patients_path: str, run: StreamRun,
    max_files_per_trigger: int | None = None, every: str | None = None,
) -> StreamingQuery:
    stream = normalize_missing(read_stream(spark, patients_path, max_files_per_trigger, PATIENTS_RAW).select(PATIENTS_RAW.fieldNames()))
    # Copies are dropped across the stream by a streaming aggregate over the whole row, which combines
    # them map-side; a row is new in the micro-batch whose timestamp is both its first and latest.
    distinct_rows = (
        stream.withColumn("_seen", F.current_timestamp())
        .groupBy(*PATIENTS_RAW.fieldNames())
        .agg(F.min("_seen").alias("_first_seen"), F.max("_seen").alias("_last_seen"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        new_rows = batch.where(F.col("_first_seen") == F.col("_last_seen")).select(PATIENTS_RAW.fieldNames()).persist()
        ages = count_ages(new_rows, run.path("ages"), batch_id)
        write_batch(clean_patients_batch(new_rows, ages), run.path("cleaned"), batch_id)
        new_rows.unpersist()

    writer = (
        distinct_rows.writeStream.outputMode("update").foreachBatch(handle)
        .option("checkpointLocation", run.checkpoint)
    )
    return start(writer, every)


def cleaned_patients(spark: SparkSession, run: StreamRun) -> DataFrame:
    return read_batches(spark, run.path("cleaned"), CLEAN_SCHEMA).select(PATIENTS_RAW.fieldNames())
