"""Runnable jobs over the whole order history, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import history as H
from shoplens.operators import quality as Q
from shoplens.plans.sql import UNITS_CTE, label
from shoplens.sources.tables import load_shop, read_table

TOP_ITEMS_K = 10
TOP_BUYERS_K = 100
HEAVY_HITTER_PHI = 0.001
LATE_GRACE_SECONDS = 3600


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "phone_orders")


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    shop = load_shop(spark, root)
    return H.sales_by_period(shop.orders, shop.products, "day")


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    shop = load_shop(spark, root)
    return H.sales_by_period(shop.orders, shop.products, "month")


def yearly_sales(spark: SparkSession, root: str) -> DataFrame:
    shop = load_shop(spark, root)
    return H.sales_by_period(shop.orders, shop.products, "year")


def _sales_sql(grain: str) -> str:
    return f"""
WITH {UNITS_CTE}
SELECT {label(grain)} AS period, count(*) AS units, sum(price) AS revenue,
       count(DISTINCT order_id) AS n_orders, count(DISTINCT buyers_id) AS n_buyers,
       count(*) FILTER (WHERE price IS NULL) AS unpriced_units
FROM priced GROUP BY 1
"""


DAILY_SALES_SQL = _sales_sql("day")
MONTHLY_SALES_SQL = _sales_sql("month")
YEARLY_SALES_SQL = _sales_sql("year")


def item_units_per_month(spark: SparkSession, root: str) -> DataFrame:
    return H.item_units_per_month(_orders(spark, root))


ITEM_UNITS_PER_MONTH_SQL = f"""
WITH {UNITS_CTE}
SELECT {label('month')} AS period, item_id, count(*) AS units FROM units GROUP BY 1, 2
"""


def buyer_revenue_per_month(spark: SparkSession, root: str) -> DataFrame:
    shop = load_shop(spark, root)
    return H.buyer_revenue_per_period(shop.orders, shop.products, "month")


BUYER_REVENUE_PER_MONTH_SQL = f"""
WITH {UNITS_CTE}
SELECT {label('month')} AS period, buyers_id, count(*) AS units, sum(price) AS revenue FROM priced GROUP BY 1, 2
"""


def top_items_per_month(spark: SparkSession, root: str) -> DataFrame:
    return H.top_items_per_month(_orders(spark, root), TOP_ITEMS_K)


TOP_ITEMS_PER_MONTH_SQL = f"""
WITH {UNITS_CTE},
per AS (SELECT {label('month')} AS period, item_id, count(*) AS units FROM units GROUP BY 1, 2),
ranked AS (SELECT period, CAST(row_number() OVER (PARTITION BY period ORDER BY units DESC, item_id ASC NULLS LAST) AS INTEGER) AS rank,
                  item_id, units FROM per)
SELECT * FROM ranked WHERE rank <= {TOP_ITEMS_K}
"""


def top_buyers_per_year(spark: SparkSession, root: str) -> DataFrame:
    shop = load_shop(spark, root)
    return H.top_buyers_per_year(shop.orders, shop.products, TOP_BUYERS_K)


TOP_BUYERS_PER_YEAR_SQL = f"""
WITH {UNITS_CTE},
per AS (SELECT {label('year')} AS period, buyers_id, sum(price) AS revenue FROM priced GROUP BY 1, 2),
ranked AS (SELECT period,
                  CAST(row_number() OVER (PARTITION BY period ORDER BY revenue DESC NULLS LAST, buyers_id ASC NULLS LAST) AS INTEGER) AS rank,
                  buyers_id, revenue FROM per)
SELECT * FROM ranked WHERE rank <= {TOP_BUYERS_K}
"""


def region_revenue(spark: SparkSession, root: str) -> DataFrame:
    shop = load_shop(spark, root)
    return H.region_revenue(shop.orders, shop.products, shop.buyers)


REGION_REVENUE_SQL = f"""
WITH {UNITS_CTE}
SELECT {label('month', 'p.time')} AS period, b.region, count(*) AS units, sum(p.price) AS revenue,
       count(DISTINCT p.buyers_id) AS n_buyers
FROM priced p LEFT JOIN buyers b ON b.id = p.buyers_id GROUP BY 1, 2
"""


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    return H.basket_size_distribution(_orders(spark, root))


BASKET_SIZE_DISTRIBUTION_SQL = f"""
SELECT {label('year')} AS period, CAST(coalesce(len(item_ids), -1) AS INTEGER) AS size, count(*) AS n_orders
FROM phone_orders WHERE time IS NOT NULL GROUP BY 1, 2
"""


def buyer_first_last_order(spark: SparkSession, root: str) -> DataFrame:
    shop = load_shop(spark, root)
    return H.buyer_first_last_order(shop.orders, shop.products)


BUYER_FIRST_LAST_ORDER_SQL = """
WITH rows AS (SELECT * FROM phone_orders WHERE buyers_id IS NOT NULL AND time IS NOT NULL),
life AS (SELECT buyers_id, min(time) AS first_time, max(time) AS last_time, count(DISTINCT order_id) AS n_orders,
                CAST(sum(coalesce(len(item_ids), 0)) AS BIGINT) AS units FROM rows GROUP BY buyers_id),
spend AS (SELECT r.buyers_id, sum(p.price) AS revenue
          FROM (SELECT buyers_id, unnest(item_ids) AS item_id FROM rows) r LEFT JOIN products p ON p.id = r.item_id
          GROUP BY r.buyers_id)
SELECT l.*, s.revenue FROM life l LEFT JOIN spend s USING (buyers_id)
"""


def new_vs_returning_buyers(spark: SparkSession, root: str) -> DataFrame:
    return H.new_vs_returning_buyers(_orders(spark, root))


NEW_VS_RETURNING_BUYERS_SQL = f"""
WITH rows AS (SELECT buyers_id, time FROM phone_orders
              WHERE buyers_id IS NOT NULL AND time IS NOT NULL AND len(item_ids) > 0),
first AS (SELECT buyers_id, {label('month', 'min(time)')} AS first_period FROM rows GROUP BY buyers_id),
active AS (SELECT DISTINCT buyers_id, {label('month')} AS period FROM rows)
SELECT a.period, count(*) AS n_active, count(*) FILTER (WHERE a.period = f.first_period) AS n_new,
       count(*) FILTER (WHERE a.period <> f.first_period) AS n_returning
FROM active a JOIN first f USING (buyers_id) GROUP BY a.period
"""


def distinct_buyers_per_day_approx(spark: SparkSession, root: str) -> DataFrame:
    return H.distinct_buyers_per_day_approx(_orders(spark, root))


def heavy_hitter_items_approx(spark: SparkSession, root: str) -> DataFrame:
    return H.heavy_hitter_items(_orders(spark, root), HEAVY_HITTER_PHI)


HEAVY_HITTER_ITEMS_APPROX_SQL = f"""
WITH {UNITS_CTE},
per AS (SELECT item_id, count(*) AS units_approx FROM units WHERE item_id IS NOT NULL GROUP BY item_id)
SELECT item_id, units_approx FROM per WHERE units_approx > {HEAVY_HITTER_PHI} * (SELECT sum(units_approx) FROM per)
"""


def unpriced_units(spark: SparkSession, root: str) -> DataFrame:
    shop = load_shop(spark, root)
    return Q.unpriced_units(shop.orders, shop.products)


UNPRICED_UNITS_SQL = f"""
WITH {UNITS_CTE}
SELECT u.item_id, CASE WHEN bool_or(p.id IS NOT NULL) THEN 'no_price' ELSE 'unknown' END AS reason,
       count(*) AS units, count(DISTINCT u.order_id) AS n_orders, max(u.time) AS last_time
FROM units u LEFT JOIN products p ON p.id = u.item_id
WHERE p.price IS NULL GROUP BY u.item_id
"""


def unknown_buyers(spark: SparkSession, root: str) -> DataFrame:
    shop = load_shop(spark, root)
    return Q.unknown_buyers(shop.orders, shop.buyers)


UNKNOWN_BUYERS_SQL = """
SELECT buyers_id, count(*) AS n_rows, CAST(sum(coalesce(len(item_ids), 0)) AS BIGINT) AS units,
       min(time) AS first_time, max(time) AS last_time
FROM phone_orders
WHERE buyers_id IS NOT NULL AND buyers_id NOT IN (SELECT id FROM buyers WHERE id IS NOT NULL)
GROUP BY buyers_id
"""


def items_never_sold(spark: SparkSession, root: str) -> DataFrame:
    shop = load_shop(spark, root)
    return Q.items_never_sold(shop.orders, shop.products)


ITEMS_NEVER_SOLD_SQL = """
SELECT id, brand, model, price FROM products
WHERE id NOT IN (SELECT x FROM (SELECT unnest(item_ids) AS x FROM phone_orders) WHERE x IS NOT NULL)
"""


def order_quality_report(spark: SparkSession, root: str) -> DataFrame:
    shop = load_shop(spark, root)
    return Q.order_quality_report(shop.orders, shop.products, shop.buyers)


ORDER_QUALITY_REPORT_SQL = """
WITH o AS (SELECT * FROM phone_orders),
numbered AS (SELECT row_number() OVER () AS rn, item_ids FROM o),
unknown_rows AS (
  SELECT DISTINCT rn FROM (SELECT rn, unnest(item_ids) AS x FROM numbered)
  WHERE x IS NOT NULL AND x NOT IN (SELECT id FROM products WHERE id IS NOT NULL)
),
d AS (SELECT order_id, buyers_id, item_ids, time, loaded_at, channel, count(*) AS copies
      FROM o GROUP BY ALL),
v AS (SELECT order_id, count(*) AS versions, sum(copies) AS rows FROM d GROUP BY order_id),
checks AS (
  SELECT 'null_time' AS check_name, count(*) FILTER (WHERE time IS NULL) AS n_rows FROM o
  UNION ALL SELECT 'null_buyer', count(*) FILTER (WHERE buyers_id IS NULL) FROM o
  UNION ALL SELECT 'unknown_buyer', count(*) FILTER (WHERE buyers_id IS NOT NULL
                    AND buyers_id NOT IN (SELECT id FROM buyers WHERE id IS NOT NULL)) FROM o
  UNION ALL SELECT 'null_basket', count(*) FILTER (WHERE item_ids IS NULL) FROM o
  UNION ALL SELECT 'empty_basket', count(*) FILTER (WHERE len(item_ids) = 0) FROM o
  UNION ALL SELECT 'null_item', count(*) FILTER (WHERE list_count(item_ids) < len(item_ids)) FROM o
  UNION ALL SELECT 'unknown_item', count(*) FROM unknown_rows
  UNION ALL SELECT 'exact_repeat', coalesce(sum(copies - 1), 0) FROM d
  UNION ALL SELECT 'amended', coalesce(sum(rows) FILTER (WHERE versions > 1), 0) FROM v
  UNION ALL SELECT 'time_before_2017', count(*) FILTER (WHERE time < TIMESTAMP '2017-01-01') FROM o
)
SELECT check_name, CAST(n_rows AS BIGINT) AS n_rows FROM checks
"""


def late_orders(spark: SparkSession, root: str) -> DataFrame:
    return Q.late_orders(_orders(spark, root), LATE_GRACE_SECONDS)


LATE_ORDERS_SQL = f"""
SELECT strftime(time, '%Y-%m-%d') AS period, count(*) AS n_late,
       CAST(sum(coalesce(len(item_ids), 0)) AS BIGINT) AS late_units,
       max(CAST(floor(epoch_us(loaded_at - time) / 1000000.0) AS BIGINT)) AS max_delay_seconds
FROM phone_orders
WHERE time IS NOT NULL
  AND loaded_at > CAST(CAST(time AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY + INTERVAL {LATE_GRACE_SECONDS} SECOND
GROUP BY 1
"""


def amended_orders(spark: SparkSession, root: str) -> DataFrame:
    return Q.amended_orders(_orders(spark, root))


AMENDED_ORDERS_SQL = """
WITH d AS (SELECT DISTINCT order_id, buyers_id, item_ids, time, loaded_at, channel FROM phone_orders),
per_load AS (SELECT order_id, loaded_at, count(*) AS n, min(coalesce(len(item_ids), 0)) AS u FROM d GROUP BY 1, 2),
per_order AS (SELECT order_id, sum(n) AS n_versions, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
              FROM per_load GROUP BY order_id)
SELECT o.order_id, CAST(o.n_versions AS BIGINT) AS n_versions, o.first_loaded_at, o.last_loaded_at,
       CAST(CASE WHEN f.n = 1 THEN f.u END AS BIGINT) AS units_first,
       CAST(CASE WHEN l.n = 1 THEN l.u END AS BIGINT) AS units_last
FROM per_order o
JOIN per_load f ON f.order_id = o.order_id AND f.loaded_at = o.first_loaded_at
JOIN per_load l ON l.order_id = o.order_id AND l.loaded_at = o.last_loaded_at
WHERE o.n_versions >= 2
"""


def brand_sales_per_month(spark: SparkSession, root: str) -> DataFrame:
    shop = load_shop(spark, root)
    return H.brand_sales_per_month(shop.orders, shop.products)


BRAND_SALES_PER_MONTH_SQL = f"""
WITH units AS (SELECT order_id, buyers_id, time, unnest(item_ids) AS item_id FROM phone_orders WHERE time IS NOT NULL)
SELECT {label('month', 'u.time')} AS period, upper(trim(p.brand)) AS brand, count(*) AS units, sum(p.price) AS revenue,
       count(DISTINCT u.item_id) AS n_models, count(DISTINCT u.buyers_id) AS n_buyers
FROM units u LEFT JOIN products p ON p.id = u.item_id GROUP BY 1, 2
"""


def monthly_sales_growth(spark: SparkSession, root: str) -> DataFrame:
    shop = load_shop(spark, root)
    return H.monthly_sales_growth(H.sales_by_period(shop.orders, shop.products, "month"))


MONTHLY_SALES_GROWTH_SQL = f"""
WITH {UNITS_CTE},
m AS (SELECT {label('month')} AS period, count(*) AS units, sum(price) AS revenue FROM priced GROUP BY 1)
SELECT m.period, m.units, m.revenue, p.units AS prev_units, p.revenue AS prev_revenue,
       CASE WHEN p.units IS NOT NULL AND p.units <> 0 THEN CAST(m.units AS DOUBLE) / CAST(p.units AS DOUBLE) - 1.0 END AS units_growth,
       CASE WHEN p.revenue IS NOT NULL AND p.revenue <> 0 THEN CAST(m.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) - 1.0 END AS revenue_growth
FROM m LEFT JOIN m p ON strftime(CAST(p.period || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m') = m.period
"""


def buyer_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    shop = load_shop(spark, root)
    return H.buyer_category_revenue(shop.orders, shop.products, shop.buyers)


BUYER_CATEGORY_REVENUE_SQL = f"""
WITH {UNITS_CTE}
SELECT {label('year', 'p.time')} AS period, b.category, count(*) AS units, sum(p.price) AS revenue,
       count(DISTINCT p.buyers_id) AS n_buyers
FROM priced p LEFT JOIN buyers b ON b.id = p.buyers_id GROUP BY 1, 2
"""


def buyer_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return H.buyer_retention_cohorts(_orders(spark, root))


BUYER_RETENTION_COHORTS_SQL = """
WITH rows AS (SELECT buyers_id, date_trunc('month', time) AS m FROM phone_orders
              WHERE buyers_id IS NOT NULL AND time IS NOT NULL AND len(item_ids) > 0),
active AS (SELECT DISTINCT buyers_id, m FROM rows),
first AS (SELECT buyers_id, min(m) AS c FROM active GROUP BY buyers_id),
cells AS (SELECT f.c, a.m, count(*) AS n_buyers FROM active a JOIN first f USING (buyers_id) GROUP BY 1, 2)
SELECT strftime(c, '%Y-%m') AS cohort, strftime(m, '%Y-%m') AS period,
       CAST(date_diff('month', c, m) AS INTEGER) AS months_since, n_buyers,
       (SELECT n_buyers FROM cells s WHERE s.c = cells.c AND s.m = cells.c) AS cohort_size
FROM cells
"""


def late_orders_per_channel(spark: SparkSession, root: str) -> DataFrame:
    return Q.late_orders_per_channel(_orders(spark, root), LATE_GRACE_SECONDS)


LATE_ORDERS_PER_CHANNEL_SQL = f"""
WITH r AS (
  SELECT channel, strftime(time, '%Y-%m-%d') AS period, item_ids,
         CAST(floor(epoch_us(loaded_at - time) / 1000000.0) AS BIGINT) AS delay,
         loaded_at > CAST(CAST(time AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY + INTERVAL {LATE_GRACE_SECONDS} SECOND AS late
  FROM phone_orders WHERE time IS NOT NULL
)
SELECT channel, period, count(*) AS n_rows, count(*) FILTER (WHERE late) AS n_late,
       CAST(coalesce(sum(coalesce(len(item_ids), 0)) FILTER (WHERE late), 0) AS BIGINT) AS late_units,
       max(delay) FILTER (WHERE late) AS max_delay_seconds
FROM r GROUP BY 1, 2
"""


TOP_REGION_BUYERS_K = 10


def top_buyers_per_region(spark: SparkSession, root: str) -> DataFrame:
    shop = load_shop(spark, root)
    return H.top_buyers_per_region(shop.orders, shop.products, shop.buyers, TOP_REGION_BUYERS_K)


TOP_BUYERS_PER_REGION_SQL = f"""
WITH {UNITS_CTE},
per AS (SELECT {label('year')} AS period, buyers_id, sum(price) AS revenue FROM priced GROUP BY 1, 2),
located AS (SELECT per.*, upper(trim(b.region)) AS region FROM per LEFT JOIN buyers b ON b.id = per.buyers_id),
ranked AS (SELECT period, region,
                  CAST(row_number() OVER (PARTITION BY period, region
                                          ORDER BY revenue DESC NULLS LAST, buyers_id ASC NULLS LAST) AS INTEGER) AS rank,
                  buyers_id, revenue FROM located)
SELECT * FROM ranked WHERE rank <= {TOP_REGION_BUYERS_K}
"""
