"""The reporting job: the eight fixed analyses over one snapshot of the stored tables, each exported as
header CSV named after it; and the end-to-end run from raw extracts to exports."""

from __future__ import annotations

import zlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from admitflow.operators.analytics import FIXED_QUERIES, fixed_query
from admitflow.plans.cleaning import run_cleaning
from admitflow.plans.loading import run_load
from admitflow.session import new_run_dir
from admitflow.sources.catalog import TableStore
from admitflow.sources.tables import bill_records, patient_records, table_path
from admitflow.sources.writes import write_counted

RUN_SCHEMA = T.StructType([T.StructField("query", T.StringType()), T.StructField("row_count", T.LongType())])


def run_all_queries(
    spark: SparkSession, patients: DataFrame, bills: DataFrame, export_dir: str, parallelism: int = 4
) -> DataFrame:
    """Run the eight analyses over one snapshot and export each to ``export_dir/<name>`` as header CSV.

    All eight are built on the same two DataFrames, whose file listings are fixed when they are
    created, so every query reads the same snapshot. Each export is a folder of part files written in
    parallel (a sorted result keeps its order across the parts) and counts its rows while writing;
    an empty result still writes its header. The eight are submitted as concurrent Spark jobs, so
    small ones share the cluster instead of queueing. A failing query raises and fails the job.
    """

    def export(name: str) -> tuple[str, int]:
        result = fixed_query(name, patients, bills)
        return name, write_counted(result, f"{export_dir.rstrip('/')}/{name}", "csv")

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        counts = list(pool.map(export, FIXED_QUERIES))
    return spark.createDataFrame(counts, RUN_SCHEMA)


def run_all_queries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "query-exports")
    return run_all_queries(spark, patient_records(spark, tables_dir), bill_records(spark, tables_dir), out)


def end_to_end_run(spark: SparkSession, patients_path: str, billing_path: str, out_dir: str, input_format: str = "parquet") -> DataFrame:
    """Clean, load, then run and export the eight analyses over the loaded tables."""
    out = out_dir.rstrip("/")
    cleaned = run_cleaning(spark, patients_path, billing_path, f"{out}/cleaning", input_format)
    store = TableStore(spark, f"{out}/store", database=f"hospital_{zlib.crc32(out.encode()):08x}")
    run_load(spark, spark.read.parquet(cleaned.patients_path), spark.read.parquet(cleaned.billing_path), store, f"{out}/quarantine")
    return run_all_queries(spark, store.read("patients"), store.read("billing"), f"{out}/exports")


def end_to_end_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "end-to-end")
    return end_to_end_run(spark, table_path(tables_dir, "patients_raw"), table_path(tables_dir, "billing_raw"), out)
