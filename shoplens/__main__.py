"""Run one job over the shop tables and write its result as Parquet.

    spark-submit --py-files shoplens.zip shoplens/__main__.py JOB ROOT OUT
    python -m shoplens JOB ROOT OUT        (local session)
    python -m shoplens --list

``JOB`` is the name of a job function in one of the job modules (for example
``last_month_report``, ``monthly_sales`` or ``message_moderation``), ``ROOT`` the folder
that holds the tables as ``<name>.parquet``, and ``OUT`` the folder the result is
written to, which must not exist yet.  The session comes from the environment, so
master, ``spark.checkpoint.dir`` and other settings are the cluster's own.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoplens.plans import history_jobs, load_jobs, moderation_jobs, planning_jobs, report_jobs, sales_jobs

JOB_MODULES = (sales_jobs, report_jobs, history_jobs, moderation_jobs, load_jobs, planning_jobs)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public job functions of the job modules: ``(spark, root) -> DataFrame``."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "root"]:
                found[name] = fn
    return found


def run(spark: SparkSession, job: str, root: str, out: str) -> None:
    """Run ``job`` over the tables under ``root`` and write its rows to ``out``."""
    table = jobs()
    if job not in table:
        raise SystemExit(f"unknown job {job!r}; run with --list to see the jobs")
    table[job](spark, root).write.parquet(out)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m shoplens", description=__doc__.split("\n")[0])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("out", nargs="?")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(jobs())))
        return
    if not (args.job and args.root and args.out):
        parser.error("JOB, ROOT and OUT are required")
    spark = SparkSession.builder.appName(f"shoplens-{args.job}").getOrCreate()
    run(spark, args.job, args.root, args.out)


if __name__ == "__main__":
    main(sys.argv[1:])
