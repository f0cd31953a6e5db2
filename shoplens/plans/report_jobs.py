"""Runnable report jobs: spreads, outliers, map data and full stored reports.

Jobs take ``(spark, root)``; reports are stored below the session's
``spark.checkpoint.dir`` and returned as read back from the store.  The latest reports are
kept there and rebuilt only when their orders have changed.  The
``*_SQL`` constants state the same results in SQL for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.periods import GRAINS
from shoplens.operators import aggregates as A
from shoplens.operators.distributions import approx_quartiles, box_stats, box_summary, tag_outliers
from shoplens.operators.geo import buyer_geo_clusters as grid_clusters
from shoplens.operators.geo import buyer_map_markers as map_markers
from shoplens.operators.history import priced_timed_units
from shoplens.operators.ranking import top_buyers as rank_buyers
from shoplens.plans.refresh import refresh_history, refresh_latest, stored_latest_summary
from shoplens.plans.reports import backfill_report, previous_periods_report
from shoplens.plans.sales_jobs import period_sales, period_units
from shoplens.plans.sql import UNITS_CTE, label, period_ctes, previous_period_ctes
from shoplens.plans.store import read_summary, write_report
from shoplens.session import cut_lineage, run_dir, shared_dir
from shoplens.sources.tables import load_shop, read_table

GRAIN = "month"
MAP_GRAIN = "year"
MAP_K = 20_000
ZOOMS = (2, 4, 6)
REPORT_K = 20_000
BACKFILL_GRAIN = "month"
# Run 1 of the refresh sees the feed as it stood at this moment.
REFRESH_CUTOFF = dt.datetime(2023, 6, 30, 12, 0, 0)

BOX_COLUMNS = ["n", "mean", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"]


def _cents(buyer_revenue: DataFrame) -> DataFrame:
    return buyer_revenue.where(F.col("revenue").isNotNull()).withColumn(
        "_cents", (F.col("revenue") * F.lit(100)).cast("long")
    )


def _item_units(spark: SparkSession, root: str) -> DataFrame:
    """Units per model of the latest period, materialised once.

    The box summary reads its values several times (size check, quartiles, fences
    joined back), so the small aggregate is checkpointed instead of re-scanning the
    period's orders for each read.
    """
    return cut_lineage(A.units_per_item(period_units(spark, root, GRAIN)))


def _buyer_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per buyer of the latest period, materialised once (see :func:`_item_units`)."""
    return cut_lineage(A.revenue_per_buyer(period_sales(spark, root, GRAIN)))


def item_units_distribution(spark: SparkSession, root: str) -> DataFrame:
    return box_summary(_item_units(spark, root), [], "units").select(*BOX_COLUMNS)


def _box_sql(values: str, scale: str) -> str:
    return f"""
vals AS ({values}),
q AS (SELECT count(*) AS n, avg(v) AS mean, quantile_cont(v, 0.25) AS q1,
             quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM vals),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q)
SELECT n, mean / {scale} AS mean, q1 / {scale} AS q1, median / {scale} AS median, q3 / {scale} AS q3,
       least(q1, (SELECT min(v) FROM vals WHERE v >= lf)) / {scale} AS whisker_low,
       greatest(q3, (SELECT max(v) FROM vals WHERE v <= hf)) / {scale} AS whisker_high,
       (SELECT count(*) FROM vals WHERE v < lf OR v > hf) AS n_outliers
FROM f WHERE n > 0"""


ITEM_UNITS_DISTRIBUTION_SQL = f"""
WITH {period_ctes(GRAIN)},
{_box_sql("SELECT count(*) AS v FROM sales GROUP BY item_id", "1.0")}
"""


def buyer_revenue_distribution(spark: SparkSession, root: str) -> DataFrame:
    cents = _cents(_buyer_revenue(spark, root))
    return box_summary(cents, [], "_cents", scale=100.0).select(*BOX_COLUMNS)


_CENTS_SQL = "SELECT CAST(r * 100 AS BIGINT) AS v FROM (SELECT sum(price) AS r FROM sales GROUP BY buyers_id) WHERE r IS NOT NULL"

BUYER_REVENUE_DISTRIBUTION_SQL = f"""
WITH {period_ctes(GRAIN)},
{_box_sql(_CENTS_SQL, "100.0")}
"""


def item_units_outliers(spark: SparkSession, root: str) -> DataFrame:
    return tag_outliers(_item_units(spark, root), [], "units").select(
        "item_id", "units", "side"
    )


_SIDE_SQL = """CASE WHEN v < lf THEN 'low' WHEN v > hf THEN 'high' ELSE 'inside' END AS side"""

ITEM_UNITS_OUTLIERS_SQL = f"""
WITH {period_ctes(GRAIN)},
per_item AS (SELECT item_id, count(*) AS v FROM sales GROUP BY item_id),
f AS (SELECT quantile_cont(v, 0.25) - 1.5 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) AS lf,
             quantile_cont(v, 0.75) + 1.5 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) AS hf FROM per_item)
SELECT item_id, v AS units, {_SIDE_SQL} FROM per_item, f
"""


def buyer_revenue_outliers(spark: SparkSession, root: str) -> DataFrame:
    cents = _cents(_buyer_revenue(spark, root))
    return tag_outliers(cents, [], "_cents").select("buyers_id", "revenue", "side")


BUYER_REVENUE_OUTLIERS_SQL = f"""
WITH {period_ctes(GRAIN)},
per_buyer AS (SELECT buyers_id, sum(price) AS revenue, CAST(sum(price) * 100 AS BIGINT) AS v
              FROM sales GROUP BY buyers_id HAVING sum(price) IS NOT NULL),
f AS (SELECT quantile_cont(v, 0.25) - 1.5 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) AS lf,
             quantile_cont(v, 0.75) + 1.5 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) AS hf FROM per_buyer)
SELECT buyers_id, revenue, {_SIDE_SQL} FROM per_buyer, f
"""


def approx_item_units_distribution(spark: SparkSession, root: str) -> DataFrame:
    return approx_quartiles(A.units_per_item(period_units(spark, root, GRAIN)), "units")


def approx_buyer_revenue_distribution(spark: SparkSession, root: str) -> DataFrame:
    return approx_quartiles(A.revenue_per_buyer(period_sales(spark, root, GRAIN)), "revenue")


def _markers(spark: SparkSession, root: str) -> DataFrame:
    top = rank_buyers(A.revenue_per_buyer(period_sales(spark, root, MAP_GRAIN)), MAP_K)
    return map_markers(top, read_table(spark, root, "buyers"), MAP_K)


def buyer_map_markers(spark: SparkSession, root: str) -> DataFrame:
    return _markers(spark, root)


_ESC = "replace(replace(replace(coalesce({c}, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"

MARKERS_CTE = f"""{period_ctes(MAP_GRAIN)},
per_buyer AS (SELECT buyers_id, sum(price) AS revenue FROM sales GROUP BY buyers_id),
top AS (
  SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, buyers_id ASC NULLS LAST) AS INTEGER) AS rank,
           buyers_id, revenue FROM per_buyer) WHERE rank <= {MAP_K}
),
markers AS (
  SELECT t.buyers_id, t.rank, b.geo_lat, b.geo_lon,
         coalesce(format('{{:,.2f}}', CAST(t.revenue AS DOUBLE)), '') AS revenue_text,
         '<strong>' || {_ESC.format(c='b.place')} || ' ' || {_ESC.format(c='b.region')} || ' Revenue:' ||
           coalesce(format('{{:,.2f}}', CAST(t.revenue AS DOUBLE)), '') || '</strong>' AS popup
  FROM top t JOIN buyers b ON b.id = t.buyers_id
  WHERE b.geo_lat IS NOT NULL AND b.geo_lon IS NOT NULL
)"""

BUYER_MAP_MARKERS_SQL = f"WITH {MARKERS_CTE} SELECT * FROM markers"


def buyer_geo_clusters(spark: SparkSession, root: str) -> DataFrame:
    return grid_clusters(_markers(spark, root), ZOOMS)


_LAT = "radians(greatest(-85.05112878, least(85.05112878, geo_lat)))"

BUYER_GEO_CLUSTERS_SQL = f"""
WITH {MARKERS_CTE},
cells AS (
  SELECT z.zoom, geo_lat, geo_lon,
         CAST(floor((geo_lon + 180.0) / 360.0 * (256.0 * pow(2.0, z.zoom)) / 80.0) AS BIGINT) AS cell_x,
         CAST(floor((1.0 - ln(tan({_LAT}) + 1.0 / cos({_LAT})) / pi()) / 2.0 * (256.0 * pow(2.0, z.zoom)) / 80.0) AS BIGINT) AS cell_y
  FROM markers, (VALUES {", ".join(f"({z})" for z in ZOOMS)}) z(zoom)
)
SELECT CAST(zoom AS INTEGER) AS zoom, cell_x, cell_y, count(*) AS n_buyers, avg(geo_lat) AS center_lat, avg(geo_lon) AS center_lon
FROM cells GROUP BY zoom, cell_x, cell_y
"""


# Full stored reports -------------------------------------------------------------------


def report_store(spark: SparkSession, root: str) -> str:
    """Where the latest reports of the tables under ``root`` are kept between runs."""
    return f"{shared_dir(spark)}/shoplens/reports/{hashlib.sha256(root.encode()).hexdigest()[:16]}"


def _stored_summary(spark: SparkSession, root: str, grains) -> DataFrame:
    shop = load_shop(spark, root)
    return stored_latest_summary(spark, shop, report_store(spark, root), grains, None, REPORT_K, ZOOMS)


def last_day_report(spark: SparkSession, root: str) -> DataFrame:
    return _stored_summary(spark, root, ["day"])


def last_month_report(spark: SparkSession, root: str) -> DataFrame:
    return _stored_summary(spark, root, ["month"])


def last_year_report(spark: SparkSession, root: str) -> DataFrame:
    return _stored_summary(spark, root, ["year"])


def report_summary_all_grains(spark: SparkSession, root: str) -> DataFrame:
    return _stored_summary(spark, root, list(GRAINS))


def summary_sql(grain: str, k: int = REPORT_K, ctes: str | None = None) -> str:
    """The one-row summary of the latest ``grain`` report (or of the period ``ctes`` select)."""
    return f"""
WITH {ctes if ctes is not None else period_ctes(grain)},
per_item AS (SELECT item_id, count(*) AS units FROM sales GROUP BY item_id),
per_buyer AS (SELECT buyers_id, sum(price) AS revenue FROM sales GROUP BY buyers_id),
rev AS (SELECT CAST(revenue * 100 AS BIGINT) AS c FROM per_buyer WHERE revenue IS NOT NULL),
top AS (SELECT buyers_id FROM per_buyer ORDER BY revenue DESC NULLS LAST, buyers_id ASC NULLS LAST LIMIT {k}),
mk AS (SELECT count(*) AS n FROM top JOIN buyers b ON b.id = top.buyers_id
       WHERE b.geo_lat IS NOT NULL AND b.geo_lon IS NOT NULL)
SELECT '{grain}' AS grain, (SELECT label FROM bounds) AS period,
       (SELECT CAST(sum(units) AS BIGINT) FROM per_item) AS units,
       (SELECT sum(revenue) FROM per_buyer) AS revenue,
       (SELECT count(*) FROM per_item) AS n_items,
       (SELECT avg(units) FROM per_item) AS mean_units,
       (SELECT quantile_cont(units, 0.5) FROM per_item) AS median_units,
       (SELECT count(*) FROM per_buyer) AS n_buyers,
       (SELECT avg(c) / 100.0 FROM rev) AS mean_revenue,
       (SELECT quantile_cont(c, 0.5) / 100.0 FROM rev) AS median_revenue,
       (SELECT n FROM mk) AS n_markers
WHERE EXISTS (SELECT 1 FROM sales)"""


LAST_DAY_REPORT_SQL = summary_sql("day")
LAST_MONTH_REPORT_SQL = summary_sql("month")
LAST_YEAR_REPORT_SQL = summary_sql("year")
REPORT_SUMMARY_ALL_GRAINS_SQL = "\nUNION ALL\n".join(f"SELECT * FROM ({summary_sql(g)})" for g in GRAINS)


def report_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Two refreshes of one store: the feed as of :data:`REFRESH_CUTOFF`, then all of it."""
    shop = load_shop(spark, root)
    store = run_dir(spark, "report_refresh")
    earlier = shop.__class__(
        orders=shop.orders.where(F.col("loaded_at") < F.lit(REFRESH_CUTOFF.isoformat(sep=" ")).cast("timestamp_ntz")),
        products=shop.products,
        buyers=shop.buyers,
    )
    refresh_latest(spark, earlier, store, GRAINS, None, REPORT_K, ZOOMS).collect()
    status = refresh_latest(spark, shop, store, GRAINS, None, REPORT_K, ZOOMS)
    return _materialised(status)


def _materialised(df: DataFrame) -> DataFrame:
    """Freeze a driver-built status table so re-evaluating it never reruns the refresh."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def _state_sql(where: str) -> str:
    return f"""
SELECT g.grain,
       CASE g.grain WHEN 'day' THEN strftime(a.t, '%Y-%m-%d') WHEN 'month' THEN strftime(a.t, '%Y-%m') ELSE strftime(a.t, '%Y') END AS period,
       (SELECT count(*) FROM u WHERE {where} AND date_trunc(g.grain, u.time) = date_trunc(g.grain, a.t)) AS units,
       (SELECT max(time) FROM u WHERE {where} AND date_trunc(g.grain, u.time) = date_trunc(g.grain, a.t)) AS max_time
FROM (SELECT max(time) AS t FROM u WHERE {where}) a, (VALUES ('day'), ('month'), ('year')) g(grain)
WHERE a.t IS NOT NULL"""


REPORT_REFRESH_SQL = f"""
WITH u AS (SELECT time, loaded_at, unnest(item_ids) AS item FROM phone_orders WHERE time IS NOT NULL),
run1 AS ({_state_sql(f"loaded_at < TIMESTAMP '{REFRESH_CUTOFF.isoformat(sep=' ')}'")}),
run2 AS ({_state_sql("TRUE")})
SELECT r2.grain, r2.period, r2.units, r2.max_time,
       CASE WHEN r1.period IS NULL OR r1.period <> r2.period THEN 'missing'
            WHEN r1.units <> r2.units OR r1.max_time IS DISTINCT FROM r2.max_time THEN 'stale'
            ELSE 'fresh' END AS status
FROM run2 r2 LEFT JOIN run1 r1 ON r1.grain = r2.grain
"""


def report_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Store the report of every month with sales and return their summaries."""
    shop = load_shop(spark, root)
    store = run_dir(spark, "report_backfill")
    report = backfill_report(shop, BACKFILL_GRAIN, REPORT_K, ZOOMS)
    try:
        write_report(report, store)
    finally:
        report.release()
    return read_summary(spark, store)


REPORT_BACKFILL_SQL = f"""
WITH {UNITS_CTE},
sales AS (SELECT *, {label(BACKFILL_GRAIN)} AS period FROM priced),
per_item AS (SELECT period, item_id, count(*) AS units FROM sales GROUP BY period, item_id),
per_buyer AS (SELECT period, buyers_id, sum(price) AS revenue FROM sales GROUP BY period, buyers_id),
ranked AS (SELECT period, buyers_id, row_number() OVER (PARTITION BY period ORDER BY revenue DESC NULLS LAST, buyers_id ASC NULLS LAST) AS rk FROM per_buyer),
mk AS (SELECT r.period, count(*) AS n FROM ranked r JOIN buyers b ON b.id = r.buyers_id
       WHERE r.rk <= {REPORT_K} AND b.geo_lat IS NOT NULL AND b.geo_lon IS NOT NULL GROUP BY r.period),
items AS (SELECT period, CAST(sum(units) AS BIGINT) AS units, count(*) AS n_items, avg(units) AS mean_units,
                 quantile_cont(units, 0.5) AS median_units FROM per_item GROUP BY period),
money AS (SELECT period, sum(revenue) AS revenue, count(*) AS n_buyers,
                 avg(CAST(revenue * 100 AS BIGINT)) / 100.0 AS mean_revenue,
                 quantile_cont(CAST(revenue * 100 AS BIGINT), 0.5) / 100.0 AS median_revenue
          FROM per_buyer GROUP BY period)
SELECT '{BACKFILL_GRAIN}' AS grain, i.period, i.units, m.revenue, i.n_items, i.mean_units, i.median_units,
       m.n_buyers, m.mean_revenue, m.median_revenue, coalesce(mk.n, 0) AS n_markers
FROM items i JOIN money m USING (period) LEFT JOIN mk USING (period)
"""


# Reports of past days are first stored from the orders that landed before this time.
HISTORY_CUTOFF = dt.datetime(2023, 6, 1)
HISTORY_GRAIN = "day"


def report_history_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Store every day's report as of :data:`HISTORY_CUTOFF`, then restate the days that gained units."""
    shop = load_shop(spark, root)
    store = run_dir(spark, "report_history_refresh")
    landed = F.col("loaded_at") < F.lit(HISTORY_CUTOFF.isoformat(sep=" ")).cast("timestamp_ntz")
    earlier = shop.__class__(shop.orders.where(landed), shop.products, shop.buyers)
    refresh_history(spark, earlier, store, HISTORY_GRAIN, REPORT_K, ZOOMS)
    return refresh_history(spark, shop, store, HISTORY_GRAIN, REPORT_K, ZOOMS)


_EARLIER = f"FILTER (WHERE loaded_at < TIMESTAMP '{HISTORY_CUTOFF.isoformat(sep=' ')}')"

REPORT_HISTORY_REFRESH_SQL = f"""
WITH u AS (SELECT time, loaded_at, unnest(item_ids) AS item_id FROM phone_orders WHERE time IS NOT NULL),
per AS (SELECT {label(HISTORY_GRAIN)} AS period, count(*) {_EARLIER} AS before, count(*) AS units,
               sum(price) {_EARLIER} AS revenue_before, sum(price) AS revenue
        FROM u LEFT JOIN products p ON p.id = u.item_id GROUP BY 1)
SELECT '{HISTORY_GRAIN}' AS grain, period, CASE WHEN before = 0 THEN 'new' ELSE 'restated' END AS status,
       nullif(before, 0) AS units_before, units, revenue_before, revenue
FROM per WHERE units > before
"""


def previous_period_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Store and return the summaries of the day, month and year before the latest ones."""
    shop = load_shop(spark, root)
    store = run_dir(spark, "previous_period_summaries")
    periods, report = previous_periods_report(shop, None, REPORT_K, ZOOMS)
    if report is None:
        return read_summary(spark, store)
    try:
        write_report(report, store)
    finally:
        report.release()
    return read_summary(spark, store)


PREVIOUS_PERIOD_SUMMARIES_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({summary_sql(g, REPORT_K, previous_period_ctes(g))})" for g in GRAINS
)


def order_value_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot summary of basket value per calendar month over the whole history.

    A basket's value is the sum of its units' catalogue prices, in the version of the
    order that landed last; baskets with no priced unit are left out.  One value
    per order, so the per-month groups grow with the data: the exact quantiles switch
    from ``percentile`` to the distributed selection when a month is too large for
    one task, and the box summary is one grouped pass with the fences broadcast.
    """
    shop = load_shop(spark, root)
    latest = F.max(F.struct("loaded_at", "time", "item_ids", "buyers_id")).alias("latest")
    current = shop.orders.groupBy("order_id").agg(latest).select("order_id", "latest.*")
    per_order = priced_timed_units(current, shop.products, "month").groupBy("period", "order_id").agg(
        F.sum("price").alias("value")
    )
    cents = cut_lineage(
        per_order.where(F.col("value").isNotNull()).select(
            "period", (F.col("value") * F.lit(100)).cast("long").alias("_cents")
        )
    )
    # One row of quartiles and fences per month, computed once; its row count bounds
    # the broadcast of the fences back to the values.
    stats = cut_lineage(box_stats(cents, ["period"], "_cents"))
    months = stats.count()
    return box_summary(cents, ["period"], "_cents", scale=100.0, stats=stats, groups=months).select(
        "period", *BOX_COLUMNS
    )


ORDER_VALUE_DISTRIBUTION_SQL = f"""
WITH current_orders AS (
  SELECT * FROM phone_orders
  QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY loaded_at DESC, time DESC NULLS LAST, item_ids DESC NULLS LAST) = 1
),
{UNITS_CTE.replace("phone_orders", "current_orders")},
per_order AS (SELECT {label('month')} AS period, order_id, sum(price) AS value FROM priced GROUP BY 1, 2),
vals AS (SELECT period, CAST(value * 100 AS BIGINT) AS v FROM per_order WHERE value IS NOT NULL),
q AS (SELECT period, count(*) AS n, avg(v) AS mean, quantile_cont(v, 0.25) AS q1,
             quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM vals GROUP BY period),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q),
w AS (SELECT f.period, min(v) FILTER (WHERE v >= lf) AS lo, max(v) FILTER (WHERE v <= hf) AS hi,
             count(*) FILTER (WHERE v < lf OR v > hf) AS n_out
      FROM vals JOIN f USING (period) GROUP BY f.period)
SELECT f.period, f.n, f.mean / 100.0 AS mean, f.q1 / 100.0 AS q1, f.median / 100.0 AS median, f.q3 / 100.0 AS q3,
       least(f.q1, w.lo) / 100.0 AS whisker_low, greatest(f.q3, w.hi) / 100.0 AS whisker_high, w.n_out AS n_outliers
FROM f JOIN w USING (period)
"""
