"""Nested JSON audit reports, one per dataset, written with Spark's JSON writer."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession


def write_json_report(spark: SparkSession, report: dict, path: str) -> DataFrame:
    """Write one nested report (a small dict of counters) as a JSON document, overwriting.

    The report holds counters only, so it is one small row whatever the data size; long lists such as
    invalid keys are written as their own datasets and referenced by path.
    """
    doc = spark.createDataFrame([(json.dumps(report, sort_keys=False),)], "report string")
    doc.coalesce(1).write.mode("overwrite").text(path)
    return spark.read.json(path)
