"""Physical plan checks: pushdown, broadcast, bounded top-k, no Python in the SQL paths."""

import pytest

from shoplens.operators import aggregates as A
from shoplens.operators.ranking import top_buyers
from shoplens.plans.sales_jobs import period_sales
from tests.compare import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_range_reaches_the_scan(spark):
    plan = _plan(period_sales(spark, data_root("sf0.01"), "month"))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time," in plan
    assert "LessThan(time," in plan


def test_catalogue_is_broadcast(spark):
    plan = _plan(period_sales(spark, data_root("sf0.01"), "year"))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_top_k_is_a_bounded_sort(spark):
    top = top_buyers(A.revenue_per_buyer(period_sales(spark, data_root("sf0.01"), "year")), 100)
    plan = _plan(top)
    assert "TakeOrderedAndProject" in plan


def test_scan_prunes_columns(spark):
    plan = _plan(A.units_per_item(period_sales(spark, data_root("sf0.01"), "day")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "phone_orders" in line][0]
    assert "loaded_at" not in scan and "channel" not in scan


def test_no_python_evaluation_in_sales_paths(spark):
    plan = _plan(A.revenue_per_buyer(period_sales(spark, data_root("sf0.01"), "month")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def _leaves(df) -> list[str]:
    found = df._jdf.queryExecution().withCachedData().collectLeaves()
    return [found.apply(i).nodeName() for i in range(found.size())]


def test_report_datasets_read_the_persisted_aggregates(spark):
    from shoplens.plans.reports import latest_report
    from shoplens.sources.tables import load_shop

    _, report = latest_report(load_shop(spark, data_root("sf0.01")), "month")
    try:
        for name, df in report.datasets.items():
            assert set(_leaves(df)) == {"InMemoryRelation"}, name
    finally:
        report.release()


def test_disguised_words_meet_in_equality_joins(spark):
    from shoplens.plans.moderation_jobs import disguised_words

    plan = _plan(disguised_words(spark, data_root("sf0.001")))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_reorder_curves_resolve_the_feed_once(spark):
    from shoplens.plans.planning_jobs import reorder_curves

    # The dates are materialised before; what is left reads the buyers only.
    plan = _plan(reorder_curves(spark, data_root("sf0.001")))
    assert "phone_orders" not in plan and "buyers" in plan


def test_order_load_shuffles_the_rows_once(spark, monkeypatch):
    from shoplens.plans import loads
    from shoplens.sources.tables import read_table

    monkeypatch.setattr(loads, "_TASK_ROWS", 100)
    plan = _plan(loads._resolve_by_range(read_table(spark, data_root("sf0.001"), "phone_orders", declared=True)))
    assert plan.count("Exchange ") == 1 and "Exchange rangepartitioning(order_id" in plan


@pytest.mark.parametrize("grain", ["month", "year"])
def test_sales_totals_shuffle_one_id_at_a_time(spark, grain):
    from shoplens.operators.history import sales_by_period
    from shoplens.sources.tables import load_shop

    shop = load_shop(spark, data_root("sf0.001"))
    plan = _plan(sales_by_period(shop.orders, shop.products, grain))
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not [line for line in shuffles if "order_id" in line and "buyers_id" in line]
