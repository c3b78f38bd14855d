"""Laws of the jobs over dated bills."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from admitflow.plans.bill_timing_jobs import close_months, place_costs
from admitflow.sources.tables import read_table


def test_every_bill_has_one_admission_or_is_listed(spark, small, workdir):
    admissions, bills, dates = (read_table(spark, small, name) for name in ("admission_records", "bill_records", "bill_dates"))
    costs = place_costs(admissions, bills, dates, workdir)
    unplaced = spark.read.parquet(f"{workdir}/bills_without_admission")
    assert costs.count() == admissions.count()
    assert unplaced.count() > 0
    assert costs.agg(F.sum("bill_count")).first()[0] + unplaced.count() == bills.count()


def test_close_carries_balances_and_sets_bills_aside(spark, small, workdir):
    bills, dates = read_table(spark, small, "bill_records"), read_table(spark, small, "bill_dates")
    rows = close_months(bills, dates, workdir).collect()
    assert rows[0].opening_balance == 0
    assert all(b.opening_balance == a.closing_balance for a, b in zip(rows, rows[1:]))
    owed = bills.join(dates, "bill_id").where("issued_on is not null and settled_on is null and total_amount is not null")
    assert rows[-1].closing_balance == owed.agg(F.sum("total_amount")).first()[0]
    assert rows[-1].open_bills == owed.count()
    aside = spark.read.parquet(f"{workdir}/bills_set_aside")
    assert aside.count() + bills.join(dates.where("issued_on is not null"), "bill_id").where("total_amount is not null").count() == bills.count()
    assert close_months(bills, dates, workdir).collect() == rows
    assert close_months(bills.limit(0), dates, os.path.join(workdir, "none")).count() == 0
