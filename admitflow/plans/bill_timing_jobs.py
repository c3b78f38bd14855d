"""Jobs over dated bills: payment delays, costs per admission and the month-end close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitflow.operators import bill_timing
from admitflow.session import new_run_dir
from admitflow.sources.tables import bill_records, read_table


def payment_delay_curve_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bill_timing.payment_delay_curve(bill_records(spark, tables_dir), read_table(spark, tables_dir, "bill_dates"))


def place_costs(admissions: DataFrame, bills: DataFrame, dates: DataFrame, out_dir: str) -> DataFrame:
    """Costs per admission; the bills that belong to none are listed under ``out_dir``."""
    unplaced = bill_timing.bills_without_admission(admissions, bills, dates)
    unplaced.write.mode("overwrite").parquet(f"{out_dir}/bills_without_admission")
    return bill_timing.admission_costs(admissions, bills, dates)


def admission_costs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = [read_table(spark, tables_dir, name) for name in ("admission_records", "bill_records", "bill_dates")]
    return place_costs(*tables, new_run_dir(spark, "admission-costs"))


def close_months(bills: DataFrame, dates: DataFrame, out_dir: str) -> DataFrame:
    """Write the balance of every month, and the bills that cannot be placed in one with the reason; return the balances.

    Both outputs replace what an earlier run left, and the tables are only read, so a run after a stop gives the same.
    """
    dated = bills.join(dates.withColumn("dated", F.lit(True)), "bill_id", "left")
    reason = (
        F.when(F.col("total_amount").isNull(), "no_amount").when(F.col("dated").isNull(), "no_dates")
        .when(F.col("issued_on").isNull(), "no_issue_date")
    )
    aside = dated.withColumn("reason", reason).where("reason is not null").select(*bills.columns, "reason")
    aside.write.mode("overwrite").parquet(f"{out_dir}/bills_set_aside")
    balances = bill_timing.monthly_balances(dated.where(reason.isNull()))
    balances.write.mode("overwrite").parquet(f"{out_dir}/monthly_balances")
    return bills.sparkSession.read.parquet(f"{out_dir}/monthly_balances").orderBy("close_month")


def month_end_close_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return close_months(bill_records(spark, tables_dir), read_table(spark, tables_dir, "bill_dates"), new_run_dir(spark, "month-end-close"))
