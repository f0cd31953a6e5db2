"""Stored reports, loads and the update store: reruns change nothing and slices equal one load."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from shoplens.plans.loads import load_orders, read_clean_orders, read_quarantine, read_updates, store_updates
from shoplens.operators.periods import resolve_anchor, resolve_period
from shoplens.plans.refresh import current_state, refresh_latest
from shoplens.plans.store import read_manifest
from shoplens.session import run_dir
from shoplens.sources.tables import load_shop, read_table
from tests.compare import data_root


def test_refresh_second_run_is_fresh_and_new_orders_make_it_stale(spark):
    root = data_root("sf0.001")
    shop = load_shop(spark, root)
    store = run_dir(spark, "test-refresh")
    first_rows = refresh_latest(spark, shop, store).collect()
    first = {r["grain"]: r["status"] for r in first_rows}
    assert first == {"day": "missing", "month": "missing", "year": "missing"}
    # A first build takes the state from the report itself; it must equal the scan's.
    anchor = resolve_anchor(shop.orders)
    state = current_state(shop, [resolve_period(shop.orders, g, None, anchor) for g in ("day", "month", "year")])
    assert {r["grain"]: (r["units"], r["max_time"]) for r in first_rows} == state
    builds = {r["grain"]: r["build_id"] for r in read_manifest(spark, store).collect()}
    second = {r["grain"]: r["status"] for r in refresh_latest(spark, shop, store).collect()}
    assert second == {"day": "fresh", "month": "fresh", "year": "fresh"}
    assert {r["grain"]: r["build_id"] for r in read_manifest(spark, store).collect()} == builds
    last = shop.orders.where(F.col("time").isNotNull() & (F.size("item_ids") > 0)).orderBy(F.desc("time")).limit(1)
    extra = last.withColumn("order_id", F.lit(-1).cast("long"))
    grown = shop.__class__(shop.orders.unionByName(extra), shop.products, shop.buyers)
    third = {r["grain"]: r["status"] for r in refresh_latest(spark, grown, store).collect()}
    assert third == {"day": "stale", "month": "stale", "year": "stale"}


@pytest.mark.parametrize("width", [1_000_000, 500])
def test_order_load_in_slices_equals_one_load(spark, width):
    feed = read_table(spark, data_root("sf0.001"), "phone_orders", declared=True)
    one, two = run_dir(spark, "test-load-one"), run_dir(spark, "test-load-two")
    load_orders(spark, feed, one, width)
    cut = F.lit(dt.datetime(2023, 3, 1).isoformat(sep=" ")).cast("timestamp_ntz")
    load_orders(spark, feed.where(F.col("loaded_at") < cut), two, width)
    load_orders(spark, feed.where(F.col("loaded_at") >= cut), two, width)
    load_orders(spark, feed, two, width)
    a, b = read_clean_orders(spark, one), read_clean_orders(spark, two)
    assert a.count() == b.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    qa, qb = read_quarantine(spark, one), read_quarantine(spark, two)
    assert qa.exceptAll(qb).count() == 0 and qb.exceptAll(qa).count() == 0


def test_update_store_rerun_adds_nothing(spark):
    messages = read_table(spark, data_root("sf0.001"), "messages")
    out = run_dir(spark, "test-updates")
    store_updates(spark, messages, out)
    n = read_updates(spark, out).count()
    store_updates(spark, messages, out)
    assert read_updates(spark, out).count() == n == messages.select("update_id").distinct().count()


def test_moderation_stream_drops_redeliveries_across_batches_and_restarts(spark):
    from shoplens.operators.moderation import message_moderation
    from shoplens.sources.tables import MESSAGES_SCHEMA
    from shoplens.streaming.moderation import read_verdicts, start_moderation_stream

    root = data_root("sf0.001")
    messages = read_table(spark, root, "messages")
    blocklist = read_table(spark, root, "blocklist")
    work = run_dir(spark, "test-moderation-stream")
    feed, sink, checkpoint = f"{work}/feed", f"{work}/verdicts", f"{work}/checkpoint"
    messages.write.mode("append").parquet(feed)

    def run():
        stream = spark.readStream.schema(MESSAGES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(feed)
        start_moderation_stream(spark, stream, blocklist, sink, checkpoint).awaitTermination()

    run()
    # A later delivery repeats a third of the updates already screened.
    messages.where(F.col("update_id") % 3 == 0).write.mode("append").parquet(feed)
    run()
    got = read_verdicts(spark, sink)
    expected = message_moderation(messages, blocklist)
    assert got.count() == got.select("update_id").distinct().count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_backfill_writes_about_one_file_per_period(spark):
    import os

    from shoplens.plans.reports import backfill_report
    from shoplens.plans.store import read_summary, write_report

    store = run_dir(spark, "test-backfill-files")
    report = backfill_report(load_shop(spark, data_root("sf0.001")), "day")
    try:
        write_report(report, store)
    finally:
        report.release()
    periods = read_summary(spark, store).count()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for name in ("item_units", "buyer_revenue", "summary"):
        files = [f for _, _, fs in os.walk(f"{store}/{name}") for f in fs if f.endswith(".parquet")]
        assert periods <= len(files) <= periods + tasks, name


def test_files_of_many_periods_are_written_by_many_tasks(spark):
    import os

    from shoplens.plans.reports import backfill_report
    from shoplens.plans.store import write_report

    store = run_dir(spark, "test-backfill-tasks")
    report = backfill_report(load_shop(spark, data_root("sf0.001")), "month")
    try:
        write_report(report, store)
    finally:
        report.release()
    for name in ("box_summaries", "markers", "clusters", "summary", "manifest"):
        files = [f for _, _, fs in os.walk(f"{store}/{name}") for f in fs if f.endswith(".parquet")]
        assert len({f.split("-")[1] for f in files}) >= 4, name


def test_latest_reports_are_kept_until_orders_or_settings_change(spark):
    from shoplens.plans import report_jobs
    from shoplens.plans.refresh import refresh_latest
    from shoplens.sources.tables import load_shop
    from tests.compare import data_root

    root = data_root("sf0.001")
    first = report_jobs.last_day_report(spark, root).collect()
    store = report_jobs.report_store(spark, root)
    builds = [r["build_id"] for r in read_manifest(spark, store).where("grain = 'day'").collect()]
    assert report_jobs.last_day_report(spark, root).collect() == first
    assert [r["build_id"] for r in read_manifest(spark, store).where("grain = 'day'").collect()] == builds
    other_k = refresh_latest(spark, load_shop(spark, root), store, ["day"], k=5).collect()
    assert [r["status"] for r in other_k] == ["stale"]


def test_a_stopped_rebuild_leaves_the_old_report(spark, monkeypatch):
    from shoplens.plans import store as S
    from shoplens.plans.refresh import refresh_latest
    from shoplens.session import run_dir
    from shoplens.sources.tables import load_shop
    from tests.compare import data_root

    shop, root = load_shop(spark, data_root("sf0.001")), run_dir(spark, "test-stopped")
    refresh_latest(spark, shop, root, ["day"])
    before = S.read_summary(spark, root).collect()
    write = S._write_partitions

    def stop_before_manifest(df, path, *rest):
        if path.endswith(S.MANIFEST):
            raise KeyboardInterrupt
        write(df, path, *rest)

    monkeypatch.setattr(S, "_write_partitions", stop_before_manifest)
    try:
        refresh_latest(spark, shop, root, ["day"], force=True)
    except KeyboardInterrupt:
        pass
    assert before and S.read_summary(spark, root).collect() == before


def _made_up_orders(spark):
    """Order 1 is replaced and then lands in two versions at once; order 2 is replaced once."""
    from shoplens.sources.tables import ORDERS_SCHEMA

    def row(order_id, item, day):
        landed = dt.datetime(2023, 1, day)
        return order_id, 7, [item], dt.datetime(2023, 1, 1), landed, "api"

    first = [row(1, 10, 1), row(2, 10, 1)]
    second = [row(1, 11, 2), row(1, 12, 2), row(2, 11, 2)]
    return [spark.createDataFrame(rows, ORDERS_SCHEMA) for rows in (first, second)]


def _loaded(spark, root):
    return [sorted(map(str, read(spark, root).collect())) for read in (read_clean_orders, read_quarantine)]


def test_order_replaced_before_its_conflict_is_quarantined_whole(spark):
    first, second = _made_up_orders(spark)
    one, two = run_dir(spark, "test-whole"), run_dir(spark, "test-slices")
    load_orders(spark, first.union(second), one)
    load_orders(spark, first, two)
    load_orders(spark, second, two)
    clean, quarantined = _loaded(spark, one)
    assert (len(clean), len(quarantined)) == (1, 3)
    assert _loaded(spark, two) == [clean, quarantined]


@pytest.mark.parametrize("stopped_at", ["superseded", "quarantine", "clean"])
def test_order_load_repeated_after_a_stop_loses_nothing(spark, monkeypatch, stopped_at):
    from shoplens.plans import loads

    first, second = _made_up_orders(spark)
    whole, root = run_dir(spark, "test-whole"), run_dir(spark, "test-stopped-load")
    load_orders(spark, first.union(second), whole)
    load_orders(spark, first, root)
    overwrite = loads._overwrite_buckets

    def stop(spark, df, path, *rest):
        if path.endswith(stopped_at):
            raise KeyboardInterrupt
        overwrite(spark, df, path, *rest)

    monkeypatch.setattr(loads, "_overwrite_buckets", stop)
    with pytest.raises(KeyboardInterrupt):
        load_orders(spark, second, root)
    monkeypatch.undo()
    load_orders(spark, second, root)
    assert _loaded(spark, root) == _loaded(spark, whole)


def test_order_load_with_crowded_id_ranges_gives_the_same_tables(spark, monkeypatch):
    from shoplens.plans import loads

    first, second = _made_up_orders(spark)
    feed = read_table(spark, data_root("sf0.001"), "phone_orders", declared=True)
    feed = feed.unionByName(first).unionByName(second)
    plain, crowded = run_dir(spark, "test-plain"), run_dir(spark, "test-crowded")
    load_orders(spark, feed, plain)
    # Made-up limits: some ranges of ids are crowded, others not, and many tasks share the rest.
    monkeypatch.setattr(loads, "_RANGE_WIDTH", 10)
    monkeypatch.setattr(loads, "_CROWDED_ROWS", 10)
    monkeypatch.setattr(loads, "_TASK_ROWS", 100)
    load_orders(spark, feed, crowded)
    assert _loaded(spark, crowded) == _loaded(spark, plain)
    assert all(_loaded(spark, plain))


def test_update_store_writes_few_files_per_bucket(spark, monkeypatch):
    import os

    from shoplens.plans import loads

    monkeypatch.setattr(loads, "MESSAGE_BUCKET_WIDTH", 20)
    out = run_dir(spark, "test-update-files")
    store_updates(spark, read_table(spark, data_root("sf0.001"), "messages"), out)
    buckets = [name for name in os.listdir(out) if name.startswith("_bucket=")]
    files = [f for name in buckets for f in os.listdir(f"{out}/{name}") if f.endswith(".parquet")]
    assert len(buckets) > 5
    assert len(files) <= len(buckets) + int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_daily_totals_do_not_depend_on_the_order_of_arrival(spark):
    import os

    from shoplens.sources.tables import ORDERS_SCHEMA
    from shoplens.streaming.orders import daily_totals, read_daily_totals, start_daily_totals_stream

    root, work, week = data_root("sf0.001"), run_dir(spark, "test-daily"), 7 * 24 * 3600
    orders, products = read_table(spark, root, "phone_orders"), read_table(spark, root, "products")
    for number in range(3):
        orders.where(F.col("order_id") % 3 == number).write.mode("append").parquet(f"{work}/feed")
        stream = spark.readStream.schema(ORDERS_SCHEMA).parquet(f"{work}/feed")
        start_daily_totals_stream(spark, stream, products, f"{work}/daily", f"{work}/checkpoint", week).awaitTermination()
    got = sorted(map(tuple, read_daily_totals(spark, f"{work}/daily").collect()))
    assert got == sorted(map(tuple, daily_totals(orders, products, week).collect()))
    assert sum(row[1] for row in got) < orders.where("time is not null").select(F.explode("item_ids")).count()
    assert sorted(name for name in os.listdir(f"{work}/daily") if "=" in name) == ["slot=0", "slot=1"]


def test_large_stream_state_is_written_by_many_tasks(spark):
    from shoplens.streaming import orders

    path = run_dir(spark, "test-state")
    orders._write_version(spark.range(0, 1000, 1, 4), path, 0, small=False)
    assert len(spark.read.parquet(path).inputFiles()) == 4
    assert orders._read_version(spark, path, spark.range(1).schema, 0).count() == 1000


def _small_shop(spark, price=10, lat=50.0):
    """One order of two units by one buyer, made up for the test."""
    from decimal import Decimal

    from shoplens.sources.tables import BUYERS_SCHEMA, ORDERS_SCHEMA, PRODUCTS_SCHEMA, ShopTables

    day = dt.datetime(2023, 5, 1, 12)
    return ShopTables(
        orders=spark.createDataFrame([(1, 7, [1, 1], day, day, "api")], ORDERS_SCHEMA),
        products=spark.createDataFrame([(1, "b", "m", 64, "red", Decimal(price), day)], PRODUCTS_SCHEMA),
        buyers=spark.createDataFrame([(7, lat, 30.0, "p", "r", "c", day)], BUYERS_SCHEMA),
    )


def test_stored_reports_follow_prices_and_buyer_points(spark):
    from shoplens.plans.refresh import refresh_history, stored_latest_summary
    from shoplens.plans.store import read_manifest

    root = run_dir(spark, "test-new-prices")

    def latest(shop):
        (row,) = stored_latest_summary(spark, shop, root, ["day"]).collect()
        return row["revenue"], row["n_markers"], read_manifest(spark, root).first()["build_id"]

    first = latest(_small_shop(spark))
    assert first[:2] == (20, 1)
    assert latest(_small_shop(spark)) == first  # unchanged tables keep their build
    assert latest(_small_shop(spark, price=20))[:2] == (40, 1)
    assert latest(_small_shop(spark, price=20, lat=None))[:2] == (40, 0)
    (restated,) = refresh_history(spark, _small_shop(spark, price=30), root).collect()
    assert (restated["status"], restated["revenue_before"], restated["revenue"]) == ("restated", 40, 60)


def test_readers_open_only_folders_of_current_builds(spark):
    from shoplens.plans.refresh import refresh_latest
    from shoplens.plans.store import read_dataset

    root = run_dir(spark, "test-builds")
    for price in (10, 20, 30):
        refresh_latest(spark, _small_shop(spark, price), root, ["day"])
    files = read_dataset(spark, root, "buyer_revenue").inputFiles()
    assert len({f.split("build_id=")[1].split("/")[0] for f in files if "build_id=" in f}) == 1
