"""Checks on the landed order feed and its links to the dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.sales import basket_size, explode_order_items
from shoplens.session import broadcast_if_small

ORDER_COLUMNS = ["order_id", "buyers_id", "item_ids", "time", "loaded_at", "channel"]


def unpriced_units(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Sold item ids without a price: ``item_id, reason, units, n_orders, last_time``."""
    units = explode_order_items(orders.where(F.col("time").isNotNull()))
    catalogue = broadcast_if_small(products.select(F.col("id").alias("_pid"), "price"))
    joined = units.join(catalogue, units["item_id"] == catalogue["_pid"], "left").where(F.col("price").isNull())
    return joined.groupBy("item_id").agg(
        F.when(F.max(F.col("_pid").isNotNull().cast("int")) == 1, "no_price").otherwise("unknown").alias("reason"),
        F.count(F.lit(1)).alias("units"),
        F.countDistinct("order_id").alias("n_orders"),
        F.max("time").alias("last_time"),
    )


def unknown_buyers(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Buyer ids of the orders missing from the buyer table, with their order volume.

    Orders are reduced to one row per buyer id before the anti-join, so the join
    moves one row per distinct buyer id, not one per order.
    """
    per_buyer = (
        orders.where(F.col("buyers_id").isNotNull())
        .groupBy("buyers_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(basket_size(F.col("item_ids"))).cast("long").alias("units"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )
    ids = buyers.select(F.col("id").alias("_bid")).where(F.col("_bid").isNotNull())
    return per_buyer.join(ids, per_buyer["buyers_id"] == ids["_bid"], "left_anti")


def items_never_sold(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Catalogue rows whose id is no element of any basket: ``id, brand, model, price``."""
    sold = orders.select(F.explode("item_ids").alias("_sid")).where(F.col("_sid").isNotNull()).distinct()
    catalogue = products.select("id", "brand", "model", "price")
    return catalogue.join(sold, catalogue["id"] == sold["_sid"], "left_anti")


def order_quality_report(orders: DataFrame, products: DataFrame, buyers: DataFrame) -> DataFrame:
    """``check_name, n_rows``: order rows flagged by each feed check (a row may have several).

    Checks of a single row are counted straight from the scan, per buyer id, so that unknown
    buyers are found among these few rows.  Only repeats and amendments regroup whole rows.
    Every grouping reduces its rows inside the map tasks first.
    """
    basket = F.col("item_ids")
    row_checks = {
        "null_time": F.col("time").isNull(),
        "null_buyer": F.col("buyers_id").isNull(),
        "null_basket": basket.isNull(),
        "empty_basket": F.size(basket) == 0,
        "null_item": F.exists(basket, lambda x: x.isNull()),
        "time_before_2017": F.col("time") < F.lit(dt.date(2017, 1, 1)).cast("timestamp_ntz"),
    }
    per_buyer = orders.groupBy("buyers_id").agg(
        *[F.count_if(flagged).alias(name) for name, flagged in row_checks.items()], F.count("buyers_id").alias("_rows")
    )
    known = buyers.select(F.col("id").alias("_bid")).where(F.col("_bid").isNotNull()).distinct()
    by_row = per_buyer.join(known, per_buyer["buyers_id"] == known["_bid"], "left").agg(
        *[F.sum(name).alias(name) for name in row_checks],
        F.sum(F.when(F.col("_bid").isNull(), F.col("_rows"))).alias("unknown_buyer"),
    )

    # All elements of a row stay in its task; only row numbers with unknown ids are shuffled.
    elements = orders.select("item_ids").withColumn("_row", F.monotonically_increasing_id())
    elements = elements.select("_row", F.explode("item_ids").alias("_item")).where(F.col("_item").isNotNull())
    ids = broadcast_if_small(products.select(F.col("id").alias("_pid")).where(F.col("_pid").isNotNull()))
    unknown = elements.join(ids, elements["_item"] == ids["_pid"], "left_anti")
    by_item = unknown.agg(F.countDistinct("_row").alias("unknown_item"))

    versions = orders.groupBy(*ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("_copies")).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_versions"), F.sum("_copies").alias("_rows")
    )
    by_order = versions.agg(
        F.sum(F.col("_rows") - F.col("_versions")).alias("exact_repeat"),
        F.sum(F.when(F.col("_versions") > 1, F.col("_rows"))).alias("amended"),
    )

    def as_rows(counts: DataFrame) -> DataFrame:
        pairs = [F.struct(F.lit(c).alias("check_name"), F.coalesce(c, F.lit(0)).cast("long").alias("n_rows")) for c in counts.columns]
        return counts.select(F.inline(F.array(*pairs)))

    return as_rows(by_row).unionByName(as_rows(by_item)).unionByName(as_rows(by_order))


def is_late(grace_seconds: int) -> Column:
    """The row landed after its order date had ended plus ``grace_seconds``."""
    day_end = F.to_date("time").cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")
    return F.col("loaded_at") > day_end + F.make_dt_interval(secs=F.lit(grace_seconds))


def delay_seconds() -> Column:
    """Whole seconds from order time to landing, rounded down."""
    delay_us = F.expr("timestampdiff(MICROSECOND, time, loaded_at)")
    return F.floor(delay_us / F.lit(1_000_000)).cast("long")


def late_orders(orders: DataFrame, grace_seconds: int = 3600) -> DataFrame:
    """Per order date: rows that landed after the day ended plus ``grace_seconds``."""
    late = orders.where(F.col("time").isNotNull() & is_late(grace_seconds))
    return late.groupBy(F.date_format("time", "yyyy-MM-dd").alias("period")).agg(
        F.count(F.lit(1)).alias("n_late"),
        F.sum(basket_size(F.col("item_ids"))).cast("long").alias("late_units"),
        F.max(delay_seconds()).alias("max_delay_seconds"),
    )


def late_orders_per_channel(orders: DataFrame, grace_seconds: int = 3600) -> DataFrame:
    """Per landing channel and order date: rows, late rows, their units and longest delay.

    Shows which feed delivers late.  One aggregation with map-side combining: a
    channel is a hot key by nature (a handful of feeds), so nothing is grouped by
    channel alone before the partial aggregates are merged.
    """
    rows = orders.where(F.col("time").isNotNull())
    late = is_late(grace_seconds)
    return rows.groupBy("channel", F.date_format("time", "yyyy-MM-dd").alias("period")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(late).alias("n_late"),
        F.sum(F.when(late, basket_size(F.col("item_ids"))).otherwise(0)).cast("long").alias("late_units"),
        F.max(F.when(late, delay_seconds())).alias("max_delay_seconds"),
    )


def amended_orders(orders: DataFrame) -> DataFrame:
    """Orders landed in several distinct versions, with basket sizes of the first and last.

    Removing copies and both groupings combine map-side before each shuffle, so
    neither copies of one row nor the versions of one order gather in one task.
    """
    distinct_rows = orders.select(*ORDER_COLUMNS).distinct()
    per_load = distinct_rows.groupBy("order_id", "loaded_at").agg(
        F.count(F.lit(1)).alias("_n"), F.first(basket_size(F.col("item_ids"))).alias("_u")
    )
    per_order = per_load.groupBy("order_id").agg(
        F.sum("_n").alias("n_versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min_by(F.struct("_n", "_u"), "loaded_at").alias("_f"),
        F.max_by(F.struct("_n", "_u"), "loaded_at").alias("_l"),
    )
    return per_order.where(F.col("n_versions") >= 2).select(
        "order_id",
        "n_versions",
        "first_loaded_at",
        "last_loaded_at",
        F.when(F.col("_f._n") == 1, F.col("_f._u")).cast("long").alias("units_first"),
        F.when(F.col("_l._n") == 1, F.col("_l._u")).cast("long").alias("units_last"),
    )
