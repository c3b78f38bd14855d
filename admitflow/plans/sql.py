"""Caller-supplied SQL over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from admitflow.sources.tables import bill_records, patient_records

# An example question asked in SQL: bills and billed amount per ward, largest first. Bills are summed per
# patient before the join, so a patient with very many bills is one row in it.
WARD_BILLING_SQL = """
SELECT p.ward, sum(b.bills) AS bills, CAST(sum(b.billed) AS decimal(20, 2)) AS billed
FROM patients p JOIN (
  SELECT patient_id, count(*) AS bills, sum(total_amount) AS billed FROM billing GROUP BY patient_id
) b ON p.patient_id = b.patient_id
GROUP BY p.ward
ORDER BY billed DESC, p.ward
"""


def sql_query(spark: SparkSession, sql: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Run ``sql`` with each DataFrame in ``tables`` visible under its name; errors are raised.

    The views are session-scoped temporary views; Catalyst optimises the text like any DataFrame plan.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def sql_query_job(spark: SparkSession, tables_dir: str, sql: str = WARD_BILLING_SQL) -> DataFrame:
    """Run SQL over the stored tables, visible as ``patients`` and ``billing``."""
    tables = {"patients": patient_records(spark, tables_dir), "billing": bill_records(spark, tables_dir)}
    return sql_query(spark, sql, tables)


# Reference SQL (DuckDB) for the example question, over the stored tables under their own names.
WARD_BILLING_SQL_OVER_STORED_TABLES = """
SELECT p.ward, count(*) AS bills, sum(b.total_amount) AS billed
FROM patient_records p JOIN bill_records b ON p.patient_id = b.patient_id
GROUP BY p.ward
ORDER BY billed DESC, p.ward
"""
