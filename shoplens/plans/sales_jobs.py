"""Runnable sales jobs over the Parquet tables under a root folder.

Each job takes ``(spark, root)`` and returns a DataFrame; the ``*_SQL`` constant
beside it is the same result stated in SQL, used by the tests as an oracle.  Period
jobs use the latest calendar month (``GRAIN``) unless they say otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import aggregates as A
from shoplens.operators.periods import latest_period as latest_period_rows
from shoplens.operators.periods import period_orders, resolve_period
from shoplens.operators.ranking import items_by_units as rank_items
from shoplens.operators.ranking import top_buyers as rank_buyers
from shoplens.operators.sales import attach_price, explode_order_items as explode_items
from shoplens.operators.sales import price_order_items as price_items
from shoplens.plans.sql import UNITS_CTE, period_ctes
from shoplens.sources.tables import load_shop, read_table

GRAIN = "month"
TOP_K = 20_000

SALES_COLUMNS = ["order_id", "buyers_id", "time", "item_id", "price"]


def period_sales(spark: SparkSession, root: str, grain: str, as_of=None) -> DataFrame:
    """Priced units of the latest ``grain`` period (empty when there are no units)."""
    shop = load_shop(spark, root)
    period = resolve_period(shop.orders, grain, as_of)
    if period is None:
        return spark.createDataFrame([], price_items(shop.orders, shop.products).schema)
    return attach_price(explode_items(period_orders(shop.orders, period)), shop.products).select(*SALES_COLUMNS)


def period_units(spark: SparkSession, root: str, grain: str, as_of=None) -> DataFrame:
    """Units of the latest ``grain`` period without prices, for jobs that only count units.

    Counting units needs no catalogue, so these jobs read the orders alone and skip
    the price join (which Catalyst cannot drop, not knowing the catalogue key is unique).
    """
    orders = read_table(spark, root, "phone_orders")
    period = resolve_period(orders, grain, as_of)
    if period is None:
        return spark.createDataFrame([], explode_items(orders).schema)
    return explode_items(period_orders(orders, period))


def explode_order_items(spark: SparkSession, root: str) -> DataFrame:
    return explode_items(read_table(spark, root, "phone_orders"))


EXPLODE_ORDER_ITEMS_SQL = """
SELECT order_id, buyers_id, time, unnest(item_ids) AS item_id FROM phone_orders
"""


def price_order_items(spark: SparkSession, root: str) -> DataFrame:
    shop = load_shop(spark, root)
    return price_items(shop.orders, shop.products)


PRICE_ORDER_ITEMS_SQL = """
WITH units AS (SELECT order_id, buyers_id, time, unnest(item_ids) AS item_id FROM phone_orders)
SELECT u.order_id, u.buyers_id, u.time, u.item_id, p.price
FROM units u LEFT JOIN products p ON p.id = u.item_id
"""


def latest_period(spark: SparkSession, root: str) -> DataFrame:
    return latest_period_rows(read_table(spark, root, "phone_orders"))


LATEST_PERIOD_SQL = f"""
WITH {UNITS_CTE},
anchor AS (SELECT max(time) AS t FROM units)
SELECT g.grain,
       CASE g.grain WHEN 'day' THEN strftime(t, '%Y-%m-%d') WHEN 'month' THEN strftime(t, '%Y-%m')
                    ELSE strftime(t, '%Y') END AS period,
       CAST(date_trunc(g.grain, t) AS DATE) AS period_start,
       CAST(CASE g.grain WHEN 'day' THEN date_trunc('day', t) + INTERVAL 1 DAY
                         WHEN 'month' THEN date_trunc('month', t) + INTERVAL 1 MONTH
                         ELSE date_trunc('year', t) + INTERVAL 1 YEAR END AS DATE) AS period_end
FROM anchor, (VALUES ('day'), ('month'), ('year')) g(grain)
WHERE t IS NOT NULL
"""


def last_day_sales(spark: SparkSession, root: str) -> DataFrame:
    return period_sales(spark, root, "day")


LAST_DAY_SALES_SQL = f"WITH {period_ctes('day')} SELECT * FROM sales"


def last_month_sales(spark: SparkSession, root: str) -> DataFrame:
    return period_sales(spark, root, "month")


LAST_MONTH_SALES_SQL = f"WITH {period_ctes('month')} SELECT * FROM sales"


def last_year_sales(spark: SparkSession, root: str) -> DataFrame:
    return period_sales(spark, root, "year")


LAST_YEAR_SALES_SQL = f"WITH {period_ctes('year')} SELECT * FROM sales"


def units_per_item(spark: SparkSession, root: str) -> DataFrame:
    return A.units_per_item(period_units(spark, root, GRAIN))


UNITS_PER_ITEM_SQL = f"""
WITH {period_ctes(GRAIN)}
SELECT item_id, count(*) AS units FROM sales GROUP BY item_id
"""


def item_units_with_product(spark: SparkSession, root: str) -> DataFrame:
    products = read_table(spark, root, "products")
    return A.item_units_with_product(A.units_per_item(period_units(spark, root, GRAIN)), products)


ITEM_UNITS_WITH_PRODUCT_SQL = f"""
WITH {period_ctes(GRAIN)},
per_item AS (SELECT item_id, count(*) AS units FROM sales GROUP BY item_id)
SELECT i.item_id, i.units, p.brand, p.model, p.price
FROM per_item i LEFT JOIN products p ON p.id = i.item_id
"""


def revenue_per_buyer(spark: SparkSession, root: str) -> DataFrame:
    return A.revenue_per_buyer(period_sales(spark, root, GRAIN))


REVENUE_PER_BUYER_SQL = f"""
WITH {period_ctes(GRAIN)}
SELECT buyers_id, sum(price) AS revenue FROM sales GROUP BY buyers_id
"""


def buyer_revenue_with_location(spark: SparkSession, root: str) -> DataFrame:
    buyers = read_table(spark, root, "buyers")
    return A.buyer_revenue_with_location(A.revenue_per_buyer(period_sales(spark, root, GRAIN)), buyers)


BUYER_REVENUE_WITH_LOCATION_SQL = f"""
WITH {period_ctes(GRAIN)},
per_buyer AS (SELECT buyers_id, sum(price) AS revenue FROM sales GROUP BY buyers_id)
SELECT r.buyers_id, r.revenue, b.geo_lat, b.geo_lon, b.place, b.region
FROM per_buyer r LEFT JOIN buyers b ON b.id = r.buyers_id
"""


def items_by_units(spark: SparkSession, root: str) -> DataFrame:
    return rank_items(A.units_per_item(period_units(spark, root, GRAIN)), None)


ITEMS_BY_UNITS_SQL = f"""
WITH {period_ctes(GRAIN)},
per_item AS (SELECT item_id, count(*) AS units FROM sales GROUP BY item_id)
SELECT CAST(row_number() OVER (ORDER BY units DESC, item_id ASC NULLS LAST) AS INTEGER) AS rank, item_id, units
FROM per_item
"""


def top_buyers(spark: SparkSession, root: str) -> DataFrame:
    return rank_buyers(A.revenue_per_buyer(period_sales(spark, root, "year")), TOP_K)


TOP_BUYERS_SQL = f"""
WITH {period_ctes('year')},
per_buyer AS (SELECT buyers_id, sum(price) AS revenue FROM sales GROUP BY buyers_id),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, buyers_id ASC NULLS LAST) AS INTEGER) AS rank,
         buyers_id, revenue
  FROM per_buyer
)
SELECT * FROM ranked WHERE rank <= {TOP_K}
"""


def top_buyers_with_location(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` top buyers of the latest year and where they are."""
    top = rank_buyers(A.revenue_per_buyer(period_sales(spark, root, "year")), k)
    located = A.buyer_revenue_with_location(top.select("buyers_id", "revenue"), read_table(spark, root, "buyers"))
    return top.select("rank", "buyers_id").join(located, "buyers_id").orderBy("rank")


