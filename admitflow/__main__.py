"""Run one job over a tables folder: ``python -m admitflow <job> <tables_dir> [--out PATH] [--show N]``.

The result is shown (first N rows) or, with ``--out``, written as Parquet. ``--list`` prints the jobs.
"""

from __future__ import annotations

import argparse

from admitflow.plans import analysis_jobs, bill_timing_jobs, cleaning_jobs, defect_jobs, io_jobs, loading_jobs, reporting, sharing, sql
from admitflow.session import build_session
from admitflow.streaming import jobs as streaming_jobs

JOB_MODULES = (analysis_jobs, bill_timing_jobs, cleaning_jobs, loading_jobs, reporting, defect_jobs, io_jobs, sharing, streaming_jobs)


def available_jobs() -> dict:
    """Every job function of the form ``<name>_job(spark, tables_dir)``, by name."""
    jobs = {"sql_query": sql.sql_query_job}
    for module in JOB_MODULES:
        for attr in dir(module):
            if attr.endswith("_job") and not attr.startswith("_"):
                jobs[attr.removesuffix("_job")] = getattr(module, attr)
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="admitflow", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(jobs))
        return
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"need a job from --list and a tables folder (got {args.job!r})")
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
