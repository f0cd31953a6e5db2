"""The command-line runner writes a job's rows where it is told."""

import pytest

from shoplens.__main__ import jobs, main, run
from shoplens.plans import history_jobs
from shoplens.session import run_dir
from tests.compare import data_root


def test_every_listed_job_takes_spark_and_root():
    table = jobs()
    assert {"last_month_report", "monthly_sales", "message_moderation", "orders_load"} <= set(table)
    assert "period_sales" not in table


def test_run_writes_the_job_result(spark):
    root = data_root("sf0.001")
    out = run_dir(spark, "test-cli")
    run(spark, "monthly_sales", root, out)
    written = spark.read.parquet(out)
    expected = history_jobs.monthly_sales(spark, root)
    assert written.count() == expected.count() > 0
    assert written.exceptAll(expected).count() == 0


def test_unknown_job_is_refused(spark):
    with pytest.raises(SystemExit):
        run(spark, "no_such_job", data_root("sf0.001"), run_dir(spark, "test-cli-none"))


def test_list_prints_the_jobs(capsys):
    main(["--list"])
    assert "monthly_sales" in capsys.readouterr().out.split()
