"""Runnable load and preflight jobs, with reference SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans.loads import load_dimensions, load_orders, read_clean_orders
from shoplens.plans.preflight import preflight_files
from shoplens.session import run_dir
from shoplens.sources.tables import REQUIRED_COLUMNS, read_table

# The feed is loaded in two slices split at this landing time, then the second again.
LOAD_SPLIT = dt.datetime(2023, 6, 1)


def orders_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the order feed in two slices and rerun the second; returns the clean table."""
    feed = read_table(spark, root, "phone_orders", declared=True)
    out = run_dir(spark, "orders_load")
    split = F.lit(LOAD_SPLIT.isoformat(sep=" ")).cast("timestamp_ntz")
    load_orders(spark, feed.where(F.col("loaded_at") < split), out)
    load_orders(spark, feed.where(F.col("loaded_at") >= split), out)
    load_orders(spark, feed.where(F.col("loaded_at") >= split), out)
    return read_clean_orders(spark, out)


ORDERS_LOAD_SQL = """
WITH m AS (SELECT order_id, max(loaded_at) AS ml FROM phone_orders GROUP BY order_id),
cur AS (SELECT DISTINCT p.* FROM phone_orders p JOIN m ON p.order_id = m.order_id AND p.loaded_at = m.ml),
single AS (SELECT order_id FROM cur GROUP BY order_id HAVING count(*) = 1)
SELECT c.order_id, c.buyers_id, c.item_ids, c.time, c.loaded_at, c.channel
FROM cur c JOIN single USING (order_id)
WHERE c.buyers_id IS NOT NULL AND c.time IS NOT NULL AND c.item_ids IS NOT NULL
"""


def dimension_load(spark: SparkSession, root: str) -> DataFrame:
    tables = {name: read_table(spark, root, name) for name in ("products", "buyers")}
    counts = load_dimensions(spark, tables, run_dir(spark, "dimension_load"))
    return spark.createDataFrame(counts.collect(), counts.schema)


def _dimension_sql(name: str) -> str:
    return f"""
SELECT '{name}' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE id IN (SELECT id FROM {name} WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)) AS rows_written,
       count(*) FILTER (WHERE id IS NULL OR id IN (SELECT id FROM {name} GROUP BY id HAVING count(*) > 1)) AS rows_rejected
FROM {name}"""


DIMENSION_LOAD_SQL = _dimension_sql("products") + "\nUNION ALL" + _dimension_sql("buyers")


def source_preflight(spark: SparkSession, root: str) -> DataFrame:
    return preflight_files(spark, root)


_REQUIRED_VALUES = ", ".join(f"('{t}', '{c}')" for t, cols in REQUIRED_COLUMNS.items() for c in cols)

SOURCE_PREFLIGHT_SQL = f"""
WITH req(table_name, col) AS (VALUES {_REQUIRED_VALUES}),
have AS (SELECT table_name, column_name FROM information_schema.columns)
SELECT r.table_name, count(h.column_name) = count(*) AS ok,
       coalesce(list_sort(list(r.col) FILTER (WHERE h.column_name IS NULL)), []::VARCHAR[]) AS missing_columns
FROM req r LEFT JOIN have h ON h.table_name = r.table_name AND h.column_name = r.col
GROUP BY r.table_name
"""
