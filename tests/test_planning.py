"""Demand backtests, stored history and listed words: laws that one SQL statement can't state."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.operators.moderation import screening_misses
from shoplens.operators.planning import bought_together, buyer_segments, demand_forecast
from shoplens.plans.loads import current_orders
from shoplens.plans.refresh import refresh_history
from shoplens.plans.store import read_manifest, read_summary
from shoplens.session import run_dir
from shoplens.sources.tables import BLOCKLIST_SCHEMA, MESSAGES_SCHEMA, load_shop, read_table
from tests.compare import data_root

HORIZON = 28


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_repeating_the_last_horizon(spark, scale):
    orders = current_orders(read_table(spark, data_root(scale), "phone_orders")).cache()
    rows = {r["item_id"]: r for r in demand_forecast(orders, HORIZON).collect()}
    units = orders.select(F.to_date("time").alias("day"), F.explode("item_ids").alias("item_id")).where("item_id IS NOT NULL")
    last = units.agg(F.max("day")).first()[0]
    before = last - dt.timedelta(days=HORIZON)
    first = before - dt.timedelta(days=HORIZON)
    naive = {
        r["item_id"]: r["count"]
        for r in units.where((F.col("day") > F.lit(first)) & (F.col("day") <= F.lit(before))).groupBy("item_id").count().collect()
    }
    assert len(rows) == units.select("item_id").distinct().count()
    ours = sum((r["units_backtest"] - r["units_actual"]) ** 2 for r in rows.values())
    theirs = sum((naive.get(i, 0) - r["units_actual"]) ** 2 for i, r in rows.items())
    assert ours <= theirs
    assert all(r["units_forecast"] >= 0 and r["units_backtest"] >= 0 for r in rows.values())
    # A forecast made one horizon earlier is what the backtest states.
    for r in demand_forecast(orders, HORIZON, before).collect():
        assert r["units_forecast"] == pytest.approx(rows[r["item_id"]]["units_backtest"])
    orders.unpersist()


def test_history_refresh_rebuilds_only_periods_with_new_units(spark):
    shop = load_shop(spark, data_root("sf0.001"))
    store, whole = run_dir(spark, "test-history"), run_dir(spark, "test-history-whole")
    earlier = shop.__class__(shop.orders.where("loaded_at < '2023-06-01'"), shop.products, shop.buyers)
    refresh_history(spark, earlier, store, "month")
    first = {r["period"]: r["build_id"] for r in read_manifest(spark, store).collect()}
    changed = {r["period"] for r in refresh_history(spark, shop, store, "month").collect()}
    second = {r["period"]: r["build_id"] for r in read_manifest(spark, store).collect()}
    assert "2023-06" in changed and len(changed) < len(second)
    assert {p for p in second if second[p] != first.get(p)} == changed
    assert refresh_history(spark, shop, store, "month").count() == 0
    assert {r["period"]: r["build_id"] for r in read_manifest(spark, store).collect()} == second
    refresh_history(spark, shop, whole, "month")
    assert sorted(read_summary(spark, store).collect()) == sorted(read_summary(spark, whole).collect())


def test_words_that_screening_misses(spark):
    # Invented words and messages.
    texts = ["«Drat» и", "dratted", "a\ndrat", "\U0001d41adrat", "two words", "fine", "drat", "dratdrat drat2 (drat)x"]
    sent = dt.datetime(2023, 1, 1)
    messages = spark.createDataFrame([(i, i, 1, 1, sent, None, t) for i, t in enumerate(texts)], MESSAGES_SCHEMA)
    words = spark.createDataFrame([("drat",), ("Drat ",), ("",), ("  Two Words",)], BLOCKLIST_SCHEMA)
    found = {(r["update_id"], r["word"]): r["whole"] for r in screening_misses(messages, words).collect()}
    assert found == {
        (0, "drat"): True,
        (1, "drat"): False,
        (2, "drat"): True,
        (3, "drat"): False,
        (4, "two words"): True,
        (7, "drat"): True,
    }
    assert screening_misses(messages, words.limit(0)).count() == 0


def test_planning_without_orders(spark):
    root = data_root("sf0.001")
    orders = read_table(spark, root, "phone_orders").limit(0)
    assert bought_together(orders).count() == 0
    assert buyer_segments(orders, read_table(spark, root, "products")).count() == 0
    assert demand_forecast(orders).count() == 0
