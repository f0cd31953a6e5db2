"""Shared pieces of the reference SQL statements (DuckDB dialect) the jobs are tested against.

Each statement reads the shop tables as views named after them (``phone_orders``,
``products``, ``buyers``, ``messages``, ``blocklist``) and states a job's result
independently of its Spark plan.
"""

from __future__ import annotations

import datetime as dt

# Units (one per basket element of a timed row) and their catalogue prices.
UNITS_CTE = """
units AS (
  SELECT order_id, buyers_id, time, unnest(item_ids) AS item_id
  FROM phone_orders WHERE time IS NOT NULL
),
priced AS (
  SELECT u.order_id, u.buyers_id, u.time, u.item_id, p.price
  FROM units u LEFT JOIN products p ON p.id = u.item_id
)"""

_INTERVAL = {"day": "INTERVAL 1 DAY", "month": "INTERVAL 1 MONTH", "year": "INTERVAL 1 YEAR"}
_LABEL = {"day": "%Y-%m-%d", "month": "%Y-%m", "year": "%Y"}


def as_of_filter(as_of: dt.date | None, col: str = "time") -> str:
    if as_of is None:
        return "TRUE"
    return f"{col} < DATE '{as_of.isoformat()}' + INTERVAL 1 DAY"


def period_ctes(grain: str, as_of: dt.date | None = None) -> str:
    """``units``, ``priced``, ``bounds`` (s, e, label) and ``sales`` of the latest period."""
    return f"""{UNITS_CTE},
anchor AS (SELECT max(time) AS t FROM units WHERE {as_of_filter(as_of)}),
bounds AS (
  SELECT CAST(date_trunc('{grain}', t) AS TIMESTAMP) AS s,
         CAST(date_trunc('{grain}', t) AS TIMESTAMP) + {_INTERVAL[grain]} AS e,
         strftime(date_trunc('{grain}', t), '{_LABEL[grain]}') AS label
  FROM anchor WHERE t IS NOT NULL
),
sales AS (
  SELECT priced.* FROM priced, bounds
  WHERE time >= s AND time < e AND {as_of_filter(as_of)}
)"""


def label(grain: str, col: str = "time") -> str:
    return f"strftime({col}, '{_LABEL[grain]}')"


def previous_period_ctes(grain: str) -> str:
    """As :func:`period_ctes`, for the calendar period just before the latest one."""
    return f"""{UNITS_CTE},
anchor AS (SELECT max(time) AS t FROM units),
bounds AS (
  SELECT CAST(date_trunc('{grain}', t) AS TIMESTAMP) - {_INTERVAL[grain]} AS s,
         CAST(date_trunc('{grain}', t) AS TIMESTAMP) AS e,
         strftime(CAST(date_trunc('{grain}', t) AS TIMESTAMP) - {_INTERVAL[grain]}, '{_LABEL[grain]}') AS label
  FROM anchor WHERE t IS NOT NULL
),
sales AS (SELECT priced.* FROM priced, bounds WHERE time >= s AND time < e)"""
