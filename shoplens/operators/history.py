"""Sales over the whole order history: per period, per model, per buyer and per region.

All of these aggregate inside the map tasks before any shuffle, so a hot buyer or a busy day
is split across tasks before its final merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.periods import period_label
from shoplens.operators.ranking import revenue_order, top_k_per_group, units_order
from shoplens.operators.sales import attach_price, basket_size, has_units
from shoplens.session import broadcast_if_small, cut_lineage


def timed_units(orders: DataFrame, grain: str | None = None) -> DataFrame:
    """Units of every order row with a known time (no date limit).

    With ``grain`` each unit also carries its ``period`` label.  The label is formatted
    once per order row, before the basket is exploded, not once per unit.
    """
    rows = orders.where(F.col("time").isNotNull())
    cols = ["order_id", "buyers_id", "time"]
    if grain is not None:
        rows = rows.withColumn("period", period_label("time", grain))
        cols.append("period")
    return rows.select(*cols, F.explode("item_ids").alias("item_id"))


def priced_timed_units(orders: DataFrame, products: DataFrame, grain: str | None = None) -> DataFrame:
    return attach_price(timed_units(orders, grain), products)


def sales_by_period(orders: DataFrame, products: DataFrame, grain: str) -> DataFrame:
    """``period, units, revenue, n_orders, n_buyers, unpriced_units`` for every period with units.

    Units are summed per period inside the map tasks.  Orders and buyers are counted apart, each
    from its own id alone, so a task never holds more than the distinct ids of its share.
    """
    sales = priced_timed_units(orders, products, grain).groupBy("period").agg(
        F.count(F.lit(1)).alias("units"),
        F.sum("price").cast("decimal(28,2)").alias("revenue"),
        F.count_if(F.col("price").isNull()).alias("unpriced_units"),
    )
    rows = orders.where(F.col("time").isNotNull() & has_units(F.col("item_ids")))
    rows = rows.withColumn("period", period_label("time", grain))
    n_orders = rows.groupBy("period").agg(F.countDistinct("order_id").alias("n_orders"))
    n_buyers = rows.groupBy("period").agg(F.countDistinct("buyers_id").alias("n_buyers"))
    return sales.join(n_orders, "period").join(n_buyers, "period").select(
        "period", "units", "revenue", "n_orders", "n_buyers", "unpriced_units"
    )


def item_units_per_month(orders: DataFrame) -> DataFrame:
    """``period, item_id, units`` per calendar month and model."""
    units = timed_units(orders, "month")
    return units.groupBy("period", "item_id").agg(F.count(F.lit(1)).alias("units"))


def buyer_revenue_per_period(orders: DataFrame, products: DataFrame, grain: str) -> DataFrame:
    """``period, buyers_id, units, revenue`` per period and buyer."""
    units = priced_timed_units(orders, products, grain)
    return units.groupBy("period", "buyers_id").agg(
        F.count(F.lit(1)).alias("units"), F.sum("price").alias("revenue")
    )


def top_items_per_month(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling models of each month: ``period, rank, item_id, units``."""
    ranked = top_k_per_group(item_units_per_month(orders), ["period"], units_order(), k)
    return ranked.select("period", F.col("rank").cast("int"), "item_id", "units")


def top_buyers_per_year(orders: DataFrame, products: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` highest-revenue buyers of each year: ``period, rank, buyers_id, revenue``."""
    per_year = buyer_revenue_per_period(orders, products, "year")
    ranked = top_k_per_group(per_year, ["period"], revenue_order(), k)
    return ranked.select("period", F.col("rank").cast("int"), "buyers_id", "revenue")


def region_revenue(orders: DataFrame, products: DataFrame, buyers: DataFrame) -> DataFrame:
    """``period, region, units, revenue, n_buyers`` per month and buyer region (exact text).

    Units are first reduced to one row per month and buyer, so the join with the
    buyer table moves one row per active buyer and month instead of one per unit.
    """
    per_buyer = buyer_revenue_per_period(orders, products, "month")
    regions = buyers.select(F.col("id").alias("_bid"), "region")
    joined = per_buyer.join(regions, per_buyer["buyers_id"] == regions["_bid"], "left")
    return joined.groupBy("period", "region").agg(
        F.sum("units").alias("units"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.count("buyers_id").alias("n_buyers"),
    )


def basket_size_distribution(orders: DataFrame) -> DataFrame:
    """``period, size, n_orders`` per year; a NULL basket has size -1."""
    rows = orders.where(F.col("time").isNotNull()).select(
        period_label("time", "year").alias("period"), basket_size(F.col("item_ids"), -1).cast("int").alias("size")
    )
    return rows.groupBy("period", "size").agg(F.count(F.lit(1)).alias("n_orders"))


def buyer_first_last_order(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per buyer: first and last order time, distinct orders, units and lifetime revenue.

    One pass: every order row becomes its priced basket elements, or a single row
    with no element when the basket is NULL or empty (``posexplode_outer`` leaves the
    position NULL there), so orders without units still count for times and orders.
    """
    rows = orders.where(F.col("buyers_id").isNotNull() & F.col("time").isNotNull())
    elements = rows.select(
        "buyers_id", "order_id", "time", F.posexplode_outer("item_ids").alias("_pos", "item_id")
    )
    priced = attach_price(elements, products)
    return priced.groupBy("buyers_id").agg(
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.countDistinct("order_id").alias("n_orders"),
        F.count("_pos").alias("units"),
        F.sum("price").alias("revenue"),
    )


def new_vs_returning_buyers(orders: DataFrame) -> DataFrame:
    """Per month: active buyers, first-time buyers and returning buyers.

    Orders are reduced to one row per buyer and month; a buyer's first month is then found
    among its own few rows.
    """
    rows = orders.where(
        F.col("buyers_id").isNotNull() & F.col("time").isNotNull() & has_units(F.col("item_ids"))
    )
    active = rows.select("buyers_id", period_label("time", "month").alias("period")).distinct()
    is_new = F.col("period") == F.col("_first")
    return active.withColumn("_first", F.min("period").over(Window.partitionBy("buyers_id"))).groupBy("period").agg(
        F.count(F.lit(1)).alias("n_active"),
        F.count_if(is_new).alias("n_new"),
        F.count_if(~is_new).alias("n_returning"),
    )


def distinct_buyers_per_day_approx(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``period, n_buyers_approx`` per day from a HyperLogLog++ sketch per day.

    With ``rsd=0.01`` a sketch holds 16k registers (12 KB) per day, whatever the
    number of buyers, and merges across partitions without a distinct shuffle.
    """
    rows = orders.where(
        F.col("time").isNotNull() & F.col("buyers_id").isNotNull() & has_units(F.col("item_ids"))
    )
    return rows.groupBy(period_label("time", "day").alias("period")).agg(
        F.approx_count_distinct("buyers_id", rsd).alias("n_buyers_approx")
    )


def heavy_hitter_items(orders: DataFrame, phi: float = 0.001) -> DataFrame:
    """``item_id, units_approx`` for every model selling more than ``phi`` of all units.

    Model ids are a catalogue-sized key space, so per-model counts with map-side
    combining are one pass over the units and exact: the reported counts have zero
    error, which meets any stated error bound.  The total is summed from the small
    per-model table, not from a second pass over the units.
    """
    units = timed_units(orders).where(F.col("item_id").isNotNull())
    # Materialised once: the total and the filter both read it, and the units behind
    # it are the whole history.
    per_item = cut_lineage(units.groupBy("item_id").agg(F.count(F.lit(1)).alias("units_approx")))
    total = per_item.agg(F.sum("units_approx")).first()[0] or 0
    return per_item.where(F.col("units_approx") > F.lit(phi * total)).select("item_id", "units_approx")


def spelling_key(name: Column) -> Column:
    """A brand or region as one group: trimmed and upper-cased, so spelling variants merge."""
    return F.upper(F.trim(name))


def brand_sales_per_month(orders: DataFrame, products: DataFrame) -> DataFrame:
    """``period, brand, units, revenue, n_models, n_buyers`` per calendar month and brand.

    Units of ids missing from the catalogue (and NULL ids) fall under a NULL brand.  Models
    and buyers are counted from two small tables, one row per month and model and one per
    month, brand and buyer, each reduced inside the map tasks.
    """
    catalogue = broadcast_if_small(
        products.select(F.col("id").alias("_pid"), spelling_key(F.col("brand")).alias("brand"), "price")
    )
    units = timed_units(orders, "month")

    def branded(rows: DataFrame) -> DataFrame:
        return rows.join(catalogue, rows["item_id"] == catalogue["_pid"], "left")

    per_model = branded(units.groupBy("period", "item_id").agg(F.count(F.lit(1)).alias("units")))
    sales = per_model.groupBy("period", "brand").agg(
        F.sum("units").alias("units"),
        F.sum(F.col("price") * F.col("units")).cast("decimal(28,2)").alias("revenue"),
        F.countDistinct("item_id").alias("n_models"),
    )
    per_buyer = branded(units).select(F.col("period").alias("_period"), F.col("brand").alias("_brand"), "buyers_id")
    buyers = per_buyer.distinct().groupBy("_period", "_brand").agg(F.count("buyers_id").alias("n_buyers"))
    same = (F.col("period") == F.col("_period")) & F.col("brand").eqNullSafe(F.col("_brand"))
    return sales.join(buyers, same).select("period", "brand", "units", "revenue", "n_models", "n_buyers")


def _growth(now: Column, before: Column) -> Column:
    """``now / before - 1`` as a double; NULL when there is no earlier value or it is 0."""
    return F.when(before.isNotNull() & (before != 0), now.cast("double") / before.cast("double") - F.lit(1.0))


def monthly_sales_growth(monthly: DataFrame) -> DataFrame:
    """Month-over-month change of the monthly totals ``period, units, revenue``.

    Each month is compared with the calendar month before it (not with the previous row),
    so a month after a gap has no previous values.
    """
    # One row per month, so one task can order them all.
    before = F.lag(F.struct("period", "units", "revenue")).over(Window.orderBy("period"))
    month_before = F.date_format(F.add_months(F.to_date(F.concat("period", F.lit("-01"))), -1), "yyyy-MM")
    follows = F.col("_before.period") == month_before
    return (
        monthly.withColumn("_before", before)
        .withColumn("prev_units", F.when(follows, F.col("_before.units")))
        .withColumn("prev_revenue", F.when(follows, F.col("_before.revenue")))
        .select(
            "period",
            "units",
            "revenue",
            "prev_units",
            "prev_revenue",
            _growth(F.col("units"), F.col("prev_units")).alias("units_growth"),
            _growth(F.col("revenue"), F.col("prev_revenue")).alias("revenue_growth"),
        )
    )


def buyer_category_revenue(orders: DataFrame, products: DataFrame, buyers: DataFrame) -> DataFrame:
    """``period, category, units, revenue, n_buyers`` per calendar year and buyer category.

    As with regions, units are first reduced to one row per year and buyer, so the
    buyer lookup moves one row per active buyer and year, not one per unit.
    """
    per_buyer = buyer_revenue_per_period(orders, products, "year")
    kinds = buyers.select(F.col("id").alias("_bid"), "category")
    joined = per_buyer.join(kinds, per_buyer["buyers_id"] == kinds["_bid"], "left")
    return joined.groupBy("period", "category").agg(
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.count("buyers_id").alias("n_buyers"),
    )


def buyer_retention_cohorts(orders: DataFrame) -> DataFrame:
    """``cohort, period, months_since, n_buyers, cohort_size`` per first-order month and later month.

    A buyer's cohort is the calendar month of its first order with at least one unit;
    it is active in every month holding such an order.  Orders are first reduced to
    one row per buyer and month (map-side), and a buyer's first month is found with a
    window over its own few active months, so no step sees more than one buyer's
    months at a time and the wholesale buyer costs no more than any other.
    """
    rows = orders.where(
        F.col("buyers_id").isNotNull() & F.col("time").isNotNull() & has_units(F.col("item_ids"))
    )
    active = rows.groupBy("buyers_id", F.trunc(F.to_date("time"), "month").alias("_month")).agg(F.count(F.lit(1)).alias("_n"))
    first = active.withColumn("_cohort", F.min("_month").over(Window.partitionBy("buyers_id")))
    per_cell = first.groupBy("_cohort", "_month").agg(F.count(F.lit(1)).alias("n_buyers"))
    sizes = per_cell.where(F.col("_cohort") == F.col("_month")).select(
        F.col("_cohort").alias("_c"), F.col("n_buyers").alias("cohort_size")
    )
    joined = per_cell.join(sizes, per_cell["_cohort"] == sizes["_c"])
    return joined.select(
        F.date_format("_cohort", "yyyy-MM").alias("cohort"),
        F.date_format("_month", "yyyy-MM").alias("period"),
        F.months_between("_month", "_cohort").cast("int").alias("months_since"),
        "n_buyers",
        "cohort_size",
    )


def top_buyers_per_region(orders: DataFrame, products: DataFrame, buyers: DataFrame, k: int = 10) -> DataFrame:
    """``period, region, rank, buyers_id, revenue``: the ``k`` top buyers of each region and year.

    Revenue is reduced to one row per year and buyer before the buyer lookup, and the
    ranking is the bounded per-group top-k, so a region holding most buyers is ranked
    without gathering them in one task.  Buyers missing from the buyer table, or
    without a region, rank under a NULL region.  Spelling variants of a region are one.
    """
    per_buyer = buyer_revenue_per_period(orders, products, "year")
    regions = buyers.select(F.col("id").alias("_bid"), spelling_key(F.col("region")).alias("region"))
    joined = per_buyer.join(regions, per_buyer["buyers_id"] == regions["_bid"], "left")
    ranked = top_k_per_group(joined, ["period", "region"], revenue_order(), k)
    return ranked.select("period", "region", F.col("rank").cast("int"), "buyers_id", "revenue")
