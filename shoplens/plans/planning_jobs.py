"""Runnable jobs for stock, price and customer planning, with their reference SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import planning as P
from shoplens.plans.load_jobs import ORDERS_LOAD_SQL
from shoplens.plans.loads import current_orders
from shoplens.plans.sql import UNITS_CTE, label
from shoplens.sources.tables import read_table

PARTNERS_K = 10
HORIZON_DAYS = 28
# The shop's first day; earlier order times are placeholders.
HISTORY_START = dt.date(2017, 1, 1)


def _current_orders(spark: SparkSession, root: str) -> DataFrame:
    return current_orders(read_table(spark, root, "phone_orders"))


def revenue_as_sold(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue at the prices of the time, beside revenue at today's prices."""
    orders, products, prices = (read_table(spark, root, t) for t in ("phone_orders", "products", "product_prices"))
    return P.revenue_as_sold(orders, products, prices)


# The price of each model from each moment on; null where the notices of a moment disagree.
MOMENTS_CTE = """
moments AS (
  SELECT id, valid_from, CASE WHEN count(DISTINCT price) = 1 AND count(price) = count(*) THEN min(price) END AS price
  FROM product_prices GROUP BY id, valid_from
)"""

REVENUE_AS_SOLD_SQL = f"""
WITH {UNITS_CTE}, {MOMENTS_CTE},
sold AS (SELECT p.time, p.price AS now, m.price AS sold
         FROM priced p ASOF LEFT JOIN moments m ON p.item_id = m.id AND p.time >= m.valid_from)
SELECT {label('month')} AS period, count(*) AS units, sum(sold) AS revenue_as_sold,
       count(*) - count(sold) AS unpriced_units, sum(now) AS revenue_current
FROM sold GROUP BY 1
"""


def price_response(spark: SparkSession, root: str) -> DataFrame:
    """Units a day of each model at every price it has had."""
    return P.price_response(read_table(spark, root, "phone_orders"), read_table(spark, root, "product_prices"))


PRICE_RESPONSE_SQL = f"""
WITH {UNITS_CTE}, {MOMENTS_CTE},
seen AS (SELECT *, row_number() OVER w AS nr, lag(price) OVER w AS before FROM moments
         WINDOW w AS (PARTITION BY id ORDER BY valid_from)),
stretches AS (SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to, price
              FROM seen WHERE nr = 1 OR price IS DISTINCT FROM before),
latest AS (SELECT max(time) AS t FROM units WHERE item_id IS NOT NULL),
counted AS (
  SELECT s.id, s.valid_from, s.valid_to, s.price, count(u.item_id) AS units
  FROM stretches s LEFT JOIN units u
    ON u.item_id = s.id AND u.time >= s.valid_from AND (s.valid_to IS NULL OR u.time < s.valid_to)
  WHERE s.price IS NOT NULL GROUP BY ALL),
timed AS (SELECT c.*, date_diff('microsecond', valid_from, CASE WHEN valid_to < t THEN valid_to ELSE t END) AS us
          FROM counted c, latest)
SELECT id, valid_from, valid_to, price, units, CASE WHEN us > 0 THEN units / (us / 86400000000.0) END AS units_per_day
FROM timed
"""


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """For every model, the ten that most often share a basket with it."""
    return P.bought_together(_current_orders(spark, root), PARTNERS_K)


BOUGHT_TOGETHER_SQL = f"""
WITH cur AS ({ORDERS_LOAD_SQL}),
parts AS (SELECT DISTINCT order_id, item_id FROM (SELECT order_id, unnest(item_ids) AS item_id FROM cur)
          WHERE item_id IS NOT NULL),
n AS (SELECT item_id, count(*) AS n FROM parts GROUP BY item_id),
pairs AS (SELECT a.item_id, b.item_id AS other_id, count(*) AS n_both
         FROM parts a JOIN parts b ON a.order_id = b.order_id AND a.item_id <> b.item_id GROUP BY 1, 2),
scored AS (SELECT b.*, n_both / (x.n + y.n - n_both) AS similarity
           FROM pairs b JOIN n x ON x.item_id = b.item_id JOIN n y ON y.item_id = b.other_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, other_id) AS rank FROM scored)
SELECT item_id, CAST(rank AS INTEGER) AS rank, other_id, n_both, similarity FROM ranked WHERE rank <= {PARTNERS_K}
"""


def buyer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and revenue scores of every buyer."""
    return P.buyer_segments(_current_orders(spark, root), read_table(spark, root, "products"))


def _score_sql(value: str) -> str:
    lower = f"rank() OVER (ORDER BY {value} ASC NULLS FIRST) - 1"
    return f"CAST(1 + (5 * ({lower})) // (SELECT count(*) FROM buyer) AS INTEGER)"


BUYER_SEGMENTS_SQL = f"""
WITH cur AS ({ORDERS_LOAD_SQL}),
per_order AS (SELECT c.order_id, any_value(c.buyers_id) AS buyers_id, any_value(c.time) AS time, sum(p.price) AS value
              FROM (SELECT order_id, buyers_id, time, unnest(item_ids) AS item_id FROM cur) c
              LEFT JOIN products p ON p.id = c.item_id GROUP BY c.order_id),
buyer AS (SELECT buyers_id, max(time) AS last_time, count(*) AS n_orders, sum(value) AS revenue
          FROM per_order GROUP BY buyers_id)
SELECT *, {_score_sql('last_time')} AS recency_score, {_score_sql('n_orders')} AS frequency_score,
       {_score_sql('revenue')} AS monetary_score
FROM buyer
"""


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Units each model should sell in the coming four weeks, with a backtest."""
    return P.demand_forecast(_current_orders(spark, root), HORIZON_DAYS)


def reorder_curves(spark: SparkSession, root: str) -> DataFrame:
    """How long buyers of each category wait until they order again."""
    return P.reorder_curves(_current_orders(spark, root), read_table(spark, root, "buyers"), HISTORY_START)


REORDER_CURVES_SQL = f"""
WITH cur AS ({ORDERS_LOAD_SQL}),
dates AS (SELECT DISTINCT buyers_id, CAST(time AS DATE) AS date FROM cur
          WHERE len(item_ids) > 0 AND buyers_id IS NOT NULL AND time >= TIMESTAMP '{HISTORY_START}'),
followed AS (SELECT *, lead(date) OVER (PARTITION BY buyers_id ORDER BY date) AS next FROM dates),
waits AS (SELECT b.category, date_diff('day', date, coalesce(next, (SELECT max(date) FROM dates))) AS days, next
          FROM followed f LEFT JOIN buyers b ON b.id = f.buyers_id),
per_day AS (SELECT category, days, count(*) AS n, count(next) AS n_reordered FROM waits GROUP BY ALL),
counted AS (SELECT *, sum(n) OVER (PARTITION BY category ORDER BY days DESC) AS n_waiting FROM per_day)
SELECT category, CAST(days AS INTEGER) AS days, CAST(n_waiting AS BIGINT) AS n_waiting, n_reordered,
       product(1 - n_reordered / n_waiting) OVER (PARTITION BY category ORDER BY days) AS share_waiting
FROM counted WHERE n_reordered > 0
"""
