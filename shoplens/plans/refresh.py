"""Keep stored reports current, rebuilding only what changed.

A stored period is current when its manifest row records the same unit count and
latest unit time as the orders hold now, and was built from the same catalogue prices and
buyer points.  Finding that out costs one aggregation over the latest year's order rows
(basket sizes and times, no explode or join) and a checksum of the two small tables; a
rebuild reads that year once for all grains that need it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions import periods as P
from shoplens.operators.periods import Period, period_of_label, period_orders, resolve_anchor, resolve_period
from shoplens.operators.sales import basket_size, has_units
from shoplens.plans.reports import DEFAULT_ZOOMS, KEYS, build_report, history_units, periods_units
from shoplens.plans.store import read_manifest, read_summaries_of, read_summary, report_settings, write_report
from shoplens.session import cut_lineage
from shoplens.sources.tables import ShopTables

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("grain", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("units", T.LongType()),
        T.StructField("max_time", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
    ]
)

HISTORY_SCHEMA = (
    "grain string, period string, status string, units_before long, units long, "
    "revenue_before decimal(28,2), revenue decimal(28,2)"
)


def build_settings(shop: ShopTables, k: int, zooms) -> str:
    """What a report depends on besides the orders: its parameters, the prices and the buyers.

    The checksums add up one hash per row, so they don't depend on the order of rows, and
    repeated rows count.
    """

    def checksum(df: DataFrame, *columns: str):
        return df.agg(F.sum(F.xxhash64(*columns).cast("decimal(20,0)")).alias("sum"))

    prices = checksum(shop.products, "id", "price")
    buyers = checksum(shop.buyers, "id", "geo_lat", "geo_lon", "place", "region")
    both = [row["sum"] for row in prices.select(F.lit(0).alias("at"), "sum").union(buyers.select(F.lit(1), "sum")).orderBy("at").collect()]
    return f"{report_settings(k, zooms)} prices={both[0]} buyers={both[1]}"


def current_state(shop: ShopTables, periods: list[Period]) -> dict[str, tuple[int, dt.datetime]]:
    """``grain -> (units, max_time)`` of each period, from one scan of the widest one."""
    widest = max(periods, key=lambda p: p.end - p.start)
    rows = period_orders(shop.orders, widest).where(has_units(F.col("item_ids")))
    aggs = []
    for p in periods:
        inside = p.contains("time")
        aggs += [
            F.sum(F.when(inside, basket_size(F.col("item_ids")))).cast("long").alias(f"{p.grain}_units"),
            F.max(F.when(inside, F.col("time"))).alias(f"{p.grain}_max"),
        ]
    row = rows.agg(*aggs).first()
    return {p.grain: (row[f"{p.grain}_units"] or 0, row[f"{p.grain}_max"]) for p in periods}


def refresh_latest(
    spark: SparkSession,
    shop: ShopTables,
    root: str,
    grains=P.GRAINS,
    as_of: dt.date | None = None,
    k: int = 20_000,
    zooms=DEFAULT_ZOOMS,
    force: bool = False,
) -> DataFrame:
    """Rebuild the stored latest report of each grain that is missing or stale.

    Returns ``grain, period, units, max_time, status`` per grain, where status tells
    what the store held before this run: ``missing`` (no report of that period),
    ``stale`` (same period, but other units, latest time, prices, buyer points, ``k`` or
    ``zooms``) or ``fresh``.  ``force`` rebuilds fresh grains too (for edits of orders that
    change neither the units nor the latest time).
    """
    anchor = resolve_anchor(shop.orders, as_of)
    if anchor is None:
        return spark.createDataFrame([], STATUS_SCHEMA)
    periods = [resolve_period(shop.orders, g, as_of, anchor) for g in grains]
    stored = {
        (r["grain"], r["period"]): (r["units"], r["max_time"], r["settings"])
        for r in read_manifest(spark, root).where(_one_of([(p.grain, p.label) for p in periods])).collect()
    }
    settings = build_settings(shop, k, zooms)
    if not stored:
        # Nothing of these periods is stored: all are missing, and the state the
        # manifest records comes out of the build itself, so the orders are read once.
        state = _build_and_store(shop, root, periods, k, zooms, settings)
        rows = [(p.grain, p.label, *state[p.grain], "missing") for p in periods]
        return spark.createDataFrame(rows, STATUS_SCHEMA)
    state = current_state(shop, periods)
    rows, rebuild = [], []
    for p in periods:
        now = state[p.grain]
        before = stored.get((p.grain, p.label))
        status = "missing" if before is None else ("fresh" if before == (*now, settings) else "stale")
        rows.append((p.grain, p.label, now[0], now[1], status))
        if status != "fresh" or force:
            rebuild.append(p)
    if rebuild:
        _build_and_store(shop, root, rebuild, k, zooms, settings)
    return spark.createDataFrame(rows, STATUS_SCHEMA)


def _build_and_store(shop: ShopTables, root: str, periods: list[Period], k: int, zooms, settings: str):
    """Build and store the reports of ``periods``; returns ``grain -> (units, max_time)``.

    Only orders from the first to the last moment of these periods are read.
    """
    report = build_report(periods_units(shop, periods), shop.buyers, k, zooms)
    try:
        write_report(report, root, settings=settings)
        state = {r["grain"]: (r["units"], r["max_time"]) for r in report["period_state"].collect()}
    finally:
        report.release()
    return {p.grain: state.get(p.grain, (0, None)) for p in periods}


def stored_latest_summary(
    spark: SparkSession,
    shop: ShopTables,
    root: str,
    grains=P.GRAINS,
    as_of: dt.date | None = None,
    k: int = 20_000,
    zooms=DEFAULT_ZOOMS,
) -> DataFrame:
    """Refresh the store for ``grains`` and return their summaries as stored."""
    status = refresh_latest(spark, shop, root, grains, as_of, k, zooms).collect()
    wanted = [(r["grain"], r["period"]) for r in status]
    return read_summary(spark, root).where(_one_of(wanted))


def _one_of(keys: list[tuple[str, str]]):
    """``(grain, period)`` in ``keys``, as partition filters the reader can prune with."""
    cond = F.lit(False)
    for grain, period in keys:
        cond = cond | ((F.col("grain") == grain) & (F.col("period") == period))
    return cond


def refresh_history(
    spark: SparkSession, shop: ShopTables, root: str, grain: str = "day", k: int = 20_000, zooms=DEFAULT_ZOOMS
) -> DataFrame:
    """Rebuild the stored report of every period of ``grain`` that orders have landed for since.

    A period is rebuilt when its unit count, its latest unit time, the prices, the buyer points
    or the report's parameters differ from what the manifest records, so an empty store gets every period and a second
    run over the same orders writes nothing.  Reports of other periods stay untouched.

    Returns ``grain, period, status, units_before, units, revenue_before, revenue`` of the
    rebuilt periods; status is ``new`` when nothing was stored for the period, else ``restated``.
    """
    settings = build_settings(shop, k, zooms)
    rows = shop.orders.where(F.col("time").isNotNull() & has_units(F.col("item_ids")))
    now = rows.groupBy(P.period_label("time", grain).alias("period")).agg(
        F.sum(basket_size(F.col("item_ids"))).cast("long").alias("units"), F.max("time").alias("max_time")
    )
    stored = read_manifest(spark, root).where(F.col("grain") == grain)
    before = stored.select("period", "build_id", F.struct("units", "max_time", "settings").alias("_stored"))
    state = F.struct("units", "max_time", F.lit(settings).alias("settings"))
    # One row per period, kept because the build replaces the manifest rows it was read from.
    changed = cut_lineage(
        now.join(before, "period", "left")
        .where(~F.col("_stored").eqNullSafe(state))
        .select(F.lit(grain).alias("grain"), "period", "build_id", F.col("_stored.units").alias("units_before"))
    )
    first, last = changed.agg(F.min("period"), F.max("period")).first()
    if first is None:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    replaced = read_summaries_of(spark, root, changed.where(F.col("build_id").isNotNull()))
    span = P.in_range(F.col("time"), period_of_label(grain, first).start, period_of_label(grain, last).end)
    labels = F.broadcast(changed.select(F.col("period").alias("_changed")))
    orders = shop.orders.where(span).join(labels, P.period_label("time", grain) == F.col("_changed"), "left_semi")
    report = build_report(history_units(replace(shop, orders=orders), grain), shop.buyers, k, zooms)
    try:
        write_report(report, root, settings=settings)
        status = F.when(F.col("units_before").isNull(), "new").otherwise("restated")
        # The summaries just stored, still cached: listing thousands of new files would take longer.
        return cut_lineage(
            report["summary"]
            .select(*KEYS, "units", "revenue")
            .join(changed, KEYS)
            .join(replaced.select(*KEYS, F.col("revenue").alias("revenue_before")), KEYS, "left")
            .select(*KEYS, status.alias("status"), "units_before", "units", "revenue_before", "revenue")
        )
    finally:
        report.release()
