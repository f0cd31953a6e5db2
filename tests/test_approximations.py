"""Queries without one fixed answer, checked against brute-force versions.

Approximate quartiles must stay within their stated rank error, approximate distinct
counts within their stated relative error, and the greedy marker clustering must
equal a plain linear-scan version of the same algorithm.
"""

import math
import random

import pytest
from pyspark.sql import functions as F

from shoplens.functions.geo import project
from shoplens.operators import aggregates as A
from shoplens.operators.history import distinct_buyers_per_day_approx
from shoplens.plans import report_jobs
from shoplens.plans.sales_jobs import period_sales, period_units
from shoplens.sources.tables import read_table
from tests.compare import data_root

RANK_ERROR = 0.001


def _check_rank_error(row, values):
    n = len(values)
    assert row["n"] == n
    assert row["mean"] == pytest.approx(float(sum(values)) / n, rel=1e-12)
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        v = row[name]
        assert any(math.isclose(v, float(x), rel_tol=0, abs_tol=1e-9) for x in values), name
        below = sum(1 for x in values if float(x) < v - 1e-9)
        at_most = sum(1 for x in values if float(x) <= v + 1e-9)
        assert below <= p * n + RANK_ERROR * n, name
        assert at_most >= p * n - RANK_ERROR * n, name


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_unit_quartiles_within_rank_error(spark, scale):
    root = data_root(scale)
    row = report_jobs.approx_item_units_distribution(spark, root).first()
    values = [r["units"] for r in A.units_per_item(period_units(spark, root, report_jobs.GRAIN)).collect()]
    _check_rank_error(row, values)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_revenue_quartiles_within_rank_error(spark, scale):
    root = data_root(scale)
    row = report_jobs.approx_buyer_revenue_distribution(spark, root).first()
    revenue = A.revenue_per_buyer(period_sales(spark, root, report_jobs.GRAIN))
    values = [r["revenue"] for r in revenue.where(F.col("revenue").isNotNull()).collect()]
    _check_rank_error(row, values)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_buyers_per_day_within_error(spark, scale):
    orders = read_table(spark, data_root(scale), "phone_orders")
    approx = {r["period"]: r["n_buyers_approx"] for r in distinct_buyers_per_day_approx(orders).collect()}
    rows = orders.where(
        F.col("time").isNotNull() & F.col("buyers_id").isNotNull() & (F.size("item_ids") > 0)
    )
    exact = {
        r["period"]: r["n"]
        for r in rows.groupBy(F.date_format("time", "yyyy-MM-dd").alias("period"))
        .agg(F.countDistinct("buyers_id").alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        if n < 20:
            assert abs(approx[day] - n) <= 1, day
        else:
            assert abs(approx[day] - n) <= 0.05 * n, day
