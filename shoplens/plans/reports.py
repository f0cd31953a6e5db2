"""Period sales reports: units per model, revenue per buyer, their spreads, and the map.

A report covers one or more calendar periods, keyed by ``grain, period``.  The same
code builds the latest day, month or year, all three at once, or every period of a
grain in the history:

1. ``units`` -- priced units tagged with the period(s) holding them.  For the latest
   periods the time range is a literal, so the Parquet scan skips everything else.
2. One pass over the units, each keyed by model and by buyer, yields both small
   aggregates, units per model and revenue per buyer, per period.  They are
   persisted; the units never are.
3. Box summaries, outlier points, top buyers, markers and clusters are computed from
   those aggregates, grouped by period, and a one-row-per-period summary joins them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import periods as P
from shoplens.operators.distributions import ONE_TASK_VALUE_LIMIT, box_stats, box_summary, tag_outliers
from shoplens.operators.geo import buyer_geo_clusters, buyer_map_markers
from shoplens.operators.periods import (
    Period,
    period_of_label,
    period_orders,
    previous_period,
    resolve_anchor,
    resolve_period,
)
from shoplens.operators.ranking import revenue_order, top_k_per_group
from shoplens.operators.sales import attach_price, explode_order_items
from shoplens.sources.tables import ShopTables

KEYS = ["grain", "period"]

SUMMARY_COLUMNS = [
    "grain",
    "period",
    "units",
    "revenue",
    "n_items",
    "mean_units",
    "median_units",
    "n_buyers",
    "mean_revenue",
    "median_revenue",
    "n_markers",
]

DEFAULT_ZOOMS = (2, 4, 6)


def period_units(shop: ShopTables, period: Period) -> DataFrame:
    """Priced units of one resolved period, tagged ``grain, period``."""
    rows = period_orders(shop.orders, period)
    units = attach_price(explode_order_items(rows), shop.products)
    return units.select(F.lit(period.grain).alias("grain"), F.lit(period.label).alias("period"), *_UNIT_COLS)


_UNIT_COLS = ["order_id", "buyers_id", "time", "item_id", "price"]


def _tagged_units(shop: ShopTables, rows: DataFrame, periods: list[Period]) -> DataFrame:
    """Priced units of ``rows`` tagged with every one of ``periods`` that holds them.

    The tags are found per order row (a unit has its order's time), then the row is
    repeated per tag and its basket exploded, so each unit appears once per period.
    """
    tags = F.filter(
        F.array(
            *[
                F.when(p.contains("time"), F.struct(F.lit(p.grain).alias("grain"), F.lit(p.label).alias("period")))
                for p in periods
            ]
        ),
        lambda t: t.isNotNull(),
    )
    tagged = rows.select(F.explode(tags).alias("_t"), "order_id", "buyers_id", "time", "item_ids")
    units = tagged.select(
        "_t.grain", "_t.period", "order_id", "buyers_id", "time", F.explode("item_ids").alias("item_id")
    )
    return attach_price(units, shop.products).select(*KEYS, *_UNIT_COLS)


def all_grain_units(shop: ShopTables, anchor: dt.datetime, as_of: dt.date | None = None) -> DataFrame:
    """Units of the latest day, month and year from one scan of the year's rows.

    Each unit of the year is tagged with every period that holds it (one to three),
    so the three reports come out of a single read and a single aggregation.
    """
    periods = [resolve_period(shop.orders, g, as_of, anchor) for g in ("day", "month", "year")]
    return _tagged_units(shop, period_orders(shop.orders, periods[-1]), periods)


def history_units(shop: ShopTables, grain: str) -> DataFrame:
    """Priced units of every period of ``grain`` in the history, tagged ``grain, period``.

    The label is formatted once per order row, before the basket is exploded.
    """
    rows = shop.orders.where(F.col("time").isNotNull()).withColumn("period", P.period_label("time", grain))
    units = rows.select("period", "order_id", "buyers_id", "time", F.explode("item_ids").alias("item_id"))
    priced = attach_price(units, shop.products)
    return priced.select(F.lit(grain).alias("grain"), "period", *_UNIT_COLS)


@dataclass
class Report:
    """Named datasets of a report on so many ``periods``, all keyed by ``grain, period``."""

    datasets: dict[str, DataFrame] = field(default_factory=dict)
    cached: list[DataFrame] = field(default_factory=list)
    periods: int = 1

    def __getitem__(self, name: str) -> DataFrame:
        return self.datasets[name]

    def release(self) -> None:
        for df in self.cached:
            df.unpersist()


# ``_set`` values of :func:`aggregate_units`: 1 marks per-model rows, 2 per-buyer rows.
PER_ITEM, PER_BUYER = 1, 2

AGGREGATE_COLUMNS = [*KEYS, "item_id", "buyers_id", "_set", "units", "revenue", "max_time"]


def aggregate_units(units: DataFrame) -> DataFrame:
    """Units per model and revenue per buyer, per period, from one pass over the units.

    Each unit is keyed twice, once by model and once by buyer, and one aggregation
    with map-side combining reduces both.  This is what grouping sets do, written
    out: a persisted grouping-sets plan is not recognised again where the report
    joins the aggregates with their own statistics, so every dataset would redo the
    scan, while this plan is read back from the cache.
    """
    no_id = F.lit(None).cast("long")
    keyed = F.explode(
        F.array(
            F.struct(F.lit(PER_ITEM).cast("long").alias("_set"), F.col("item_id").alias("item_id"), no_id.alias("buyers_id")),
            F.struct(F.lit(PER_BUYER).cast("long").alias("_set"), no_id.alias("item_id"), F.col("buyers_id").alias("buyers_id")),
        )
    ).alias("_k")
    sides = units.select(*KEYS, keyed, "price", "time").select(*KEYS, "_k.*", "price", "time")
    both = sides.groupBy(*KEYS, "item_id", "buyers_id", "_set").agg(
        F.count(F.lit(1)).alias("units"),
        F.sum("price").alias("revenue"),
        F.max("time").alias("max_time"),
    )
    return both.select(*AGGREGATE_COLUMNS)


def merge_aggregates(*parts: DataFrame) -> DataFrame:
    """Combine partial outputs of :func:`aggregate_units` (e.g. an old state and a new batch)."""
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy(*KEYS, "item_id", "buyers_id", "_set").agg(
        F.sum("units").cast("long").alias("units"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.max("max_time").alias("max_time"),
    ).select(*AGGREGATE_COLUMNS)


def build_report(units: DataFrame, buyers: DataFrame, k: int = 20_000, zooms=DEFAULT_ZOOMS) -> Report:
    """All datasets of the report over ``units`` (see the module docstring)."""
    return report_from_aggregates(aggregate_units(units), buyers, k, zooms)


def report_from_aggregates(both: DataFrame, buyers: DataFrame, k: int = 20_000, zooms=DEFAULT_ZOOMS) -> Report:
    """All datasets of the report from the output of :func:`aggregate_units`."""
    both = both.persist(StorageLevel.MEMORY_AND_DISK)
    item_units = both.where(F.col("_set") == PER_ITEM).select(*KEYS, "item_id", "units")
    buyer_revenue = both.where(F.col("_set") == PER_BUYER).select(*KEYS, "buyers_id", "units", "revenue")
    cents = buyer_revenue.withColumn("_cents", (F.col("revenue") * F.lit(100)).cast("long"))
    priced = cents.where(F.col("_cents").isNotNull())
    cached = [both]

    def keep(df: DataFrame) -> DataFrame:
        # Small per-period tables read by several datasets: compute them once.
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        cached.append(df)
        return df

    is_item, is_buyer = F.col("_set") == PER_ITEM, F.col("_set") == PER_BUYER
    totals = keep(
        both.groupBy(*KEYS).agg(
            F.sum(F.when(is_item, F.col("units"))).cast("long").alias("units"),
            F.count_if(is_item).alias("n_items"),
            F.sum(F.when(is_buyer, F.col("revenue"))).cast("decimal(28,2)").alias("revenue"),
            F.count_if(is_buyer).alias("n_buyers"),
            F.max("max_time").alias("max_time"),
        )
    )
    # One small job sizes every later step: the largest period picks the quantile
    # method, and the number of periods bounds the per-period tables we broadcast.
    size = totals.agg(
        F.max(F.greatest("n_items", "n_buyers")).alias("most"), F.count(F.lit(1)).alias("periods")
    ).first()
    method = "percentile" if (size["most"] or 0) <= ONE_TASK_VALUE_LIMIT else "select"
    groups = size["periods"]

    item_stats = keep(box_stats(item_units, KEYS, "units", method))
    revenue_stats = keep(box_stats(priced, KEYS, "_cents", method))
    item_box = keep(box_summary(item_units, KEYS, "units", stats=item_stats, groups=groups))
    revenue_box = keep(box_summary(priced, KEYS, "_cents", scale=100.0, stats=revenue_stats, groups=groups))
    item_points = tag_outliers(item_units, KEYS, "units", stats=item_stats, groups=groups).select(
        *KEYS, "item_id", "units", "side"
    )
    buyer_points = tag_outliers(cents, KEYS, "_cents", stats=revenue_stats, groups=groups).select(
        *KEYS, "buyers_id", "revenue", "side"
    )
    top = top_k_per_group(buyer_revenue, KEYS, revenue_order(), k, largest=size["most"]).select(
        *KEYS, F.col("rank").cast("int").alias("rank"), "buyers_id", "revenue"
    )
    markers = keep(buyer_map_markers(top, buyers, k, keys=KEYS, groups=groups))
    clusters = buyer_geo_clusters(markers, zooms, keys=KEYS)

    boxes = item_box.select(*KEYS, F.lit("units").alias("measure"), *BOX_COLUMNS).unionByName(
        revenue_box.select(*KEYS, F.lit("revenue").alias("measure"), *BOX_COLUMNS)
    )
    datasets = {
        "item_units": item_points,
        "buyer_revenue": buyer_points,
        "box_summaries": boxes,
        "top_buyers": top,
        "markers": markers,
        "clusters": clusters,
        "period_state": totals.select(*KEYS, "units", "max_time"),
        "summary": summarise(totals, item_box, revenue_box, markers),
    }
    return Report(datasets, cached, groups)


BOX_COLUMNS = ["n", "mean", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"]


def summarise(totals: DataFrame, item_box: DataFrame, revenue_box: DataFrame, markers: DataFrame) -> DataFrame:
    """One summary row per period from the small per-period tables, with a single regroup."""
    none = {
        "units": "long",
        "revenue": "decimal(28,2)",
        "n_items": "long",
        "mean_units": "double",
        "median_units": "double",
        "n_buyers": "long",
        "mean_revenue": "double",
        "median_revenue": "double",
        "n_markers": "long",
    }

    def part(df: DataFrame, **cols) -> DataFrame:
        return df.select(
            *KEYS, *[(cols[c] if c in cols else F.lit(None)).cast(t).alias(c) for c, t in none.items()]
        )

    parts = [
        part(totals, units=F.col("units"), revenue=F.col("revenue"), n_items=F.col("n_items"), n_buyers=F.col("n_buyers")),
        part(item_box, mean_units=F.col("mean"), median_units=F.col("median")),
        part(revenue_box, mean_revenue=F.col("mean"), median_revenue=F.col("median")),
        part(markers.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n")), n_markers=F.col("n")),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    first = [F.first(c, ignorenulls=True).alias(c) for c in none]
    rolled = union.groupBy(*KEYS).agg(*first, F.max(F.col("units").isNotNull().cast("int")).alias("_has_units"))
    return rolled.where(F.col("_has_units") == 1).select(
        *KEYS, *[F.coalesce("n_markers", F.lit(0)).alias(c) if c == "n_markers" else c for c in none]
    )


def latest_report(shop: ShopTables, grain: str, as_of: dt.date | None = None, k: int = 20_000, zooms=DEFAULT_ZOOMS):
    """The report of the latest ``grain`` period, or None when there are no units."""
    period = resolve_period(shop.orders, grain, as_of)
    if period is None:
        return None, None
    return period, build_report(period_units(shop, period), shop.buyers, k, zooms)


def latest_reports_all_grains(shop: ShopTables, as_of: dt.date | None = None, k: int = 20_000, zooms=DEFAULT_ZOOMS):
    """Day, month and year reports from one reading of the latest year's orders."""
    anchor = resolve_anchor(shop.orders, as_of)
    if anchor is None:
        return None, None
    periods = [resolve_period(shop.orders, g, as_of, anchor) for g in P.GRAINS]
    return periods, build_report(all_grain_units(shop, anchor, as_of), shop.buyers, k, zooms)


def backfill_report(shop: ShopTables, grain: str, k: int = 20_000, zooms=DEFAULT_ZOOMS) -> Report:
    """Reports of every period of ``grain`` that holds units."""
    P.check_grain(grain)
    return build_report(history_units(shop, grain), shop.buyers, k, zooms)


def periods_units(shop: ShopTables, periods: list[Period]) -> DataFrame:
    """Units of several periods from one scan of the range covering them all.

    Each unit is tagged with every period that holds it, as for the latest periods,
    so any set of periods (of any grains) becomes one report.
    """
    lo, hi = min(p.start for p in periods), max(p.end for p in periods)
    return _tagged_units(shop, period_orders(shop.orders, Period("year", "", lo, hi)), periods)


def period_report(shop: ShopTables, grain: str, label: str, k: int = 20_000, zooms=DEFAULT_ZOOMS) -> Report:
    """The report of the calendar period ``label`` of ``grain`` (empty when it has no units)."""
    return build_report(periods_units(shop, [period_of_label(grain, label)]), shop.buyers, k, zooms)


def previous_periods_report(shop: ShopTables, as_of: dt.date | None = None, k: int = 20_000, zooms=DEFAULT_ZOOMS):
    """Reports of the day, month and year just before the latest ones, for comparison.

    Returns ``(periods, report)``, or ``(None, None)`` when there are no units.
    """
    anchor = resolve_anchor(shop.orders, as_of)
    if anchor is None:
        return None, None
    periods = [previous_period(resolve_period(shop.orders, g, as_of, anchor)) for g in P.GRAINS]
    return periods, build_report(periods_units(shop, periods), shop.buyers, k, zooms)
