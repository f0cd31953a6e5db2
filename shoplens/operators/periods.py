"""The latest sale and the calendar day, month and year that hold it.

"Latest" means the calendar period holding the greatest unit time, optionally as of
a date: not a rolling window and not the wall clock.  Empty and NULL baskets hold no
unit, so they cannot set the anchor.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import periods as P
from shoplens.operators.sales import dated_orders, has_units


def anchor_frame(orders: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """One row, ``anchor``: the latest time of any unit (NULL when there is none).

    Taken on the order rows (a non-empty basket has at least one unit at its time), so
    no explode or join is needed to find it.
    """
    rows = dated_orders(orders, as_of).where(has_units(F.col("item_ids")))
    return rows.agg(F.max("time").alias("anchor"))


def latest_period(orders: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Three rows ``grain, period, period_start, period_end``; no rows without units.

    The anchor is resolved first (see :func:`resolve_anchor`), so the rows are
    derived from one driver-side value and the baskets are read only near it.
    """
    anchor = resolve_anchor(orders, as_of)
    one = orders.sparkSession.range(1).select(
        (P.ntz_literal(anchor) if anchor is not None else F.lit(None).cast("timestamp_ntz")).alias("anchor")
    )
    return period_rows(one)


def period_rows(anchors: DataFrame) -> DataFrame:
    """``grain, period, period_start, period_end`` for the ``anchor`` column of each row."""
    day = F.to_date("anchor")
    rows = [
        F.struct(
            F.lit(g).alias("grain"),
            P.period_label(P.period_start(day, g), g).alias("period"),
            P.period_start(day, g).alias("period_start"),
            P.period_end(P.period_start(day, g), g).alias("period_end"),
        )
        for g in P.GRAINS
    ]
    return anchors.where(F.col("anchor").isNotNull()).select(F.explode(F.array(*rows)).alias("p")).select("p.*")


@dataclass(frozen=True)
class Period:
    """A calendar period resolved on the driver, so its bounds become scan literals."""

    grain: str
    label: str
    start: dt.date
    end: dt.date
    anchor: dt.datetime | None = None
    as_of: dt.date | None = None

    def contains(self, time_col: str = "time"):
        return P.in_range(F.col(time_col), self.start, self.end) & P.not_after(F.col(time_col), self.as_of)


# How far before the latest order time the anchor search first looks for a unit.
ANCHOR_WINDOW = dt.timedelta(days=1)


def resolve_anchor(orders: DataFrame, as_of: dt.date | None = None) -> dt.datetime | None:
    """The anchor (latest unit time) as a driver-side value.

    The baskets are the widest column of the orders, so the search avoids reading
    them for the whole table: the latest order time comes from the ``time`` column
    alone, and only order rows within :data:`ANCHOR_WINDOW` of it are checked for a
    non-empty basket (a range the scan prunes by row-group statistics).  All times
    are at most that latest time, so a unit found there is the global latest; only
    when the window holds no unit does the search fall back to the rows before it.
    """
    dated = dated_orders(orders, as_of)
    latest = dated.agg(F.max("time").alias("t")).first()["t"]
    if latest is None:
        return None
    lower = P.ntz_literal(latest - ANCHOR_WINDOW)
    near = anchor_frame(orders.where(F.col("time") >= lower), as_of).first()["anchor"]
    if near is not None:
        return near
    return anchor_frame(orders.where(F.col("time") < lower), as_of).first()["anchor"]


def resolve_period(orders: DataFrame, grain: str, as_of: dt.date | None = None, anchor=None) -> Period | None:
    """The latest ``grain`` period as driver-side literals, or None when there are no units."""
    P.check_grain(grain)
    if anchor is None:
        anchor = resolve_anchor(orders, as_of)
    if anchor is None:
        return None
    start, end = P.python_bounds(anchor.date(), grain)
    return Period(grain, P.python_label(start, grain), start, end, anchor, as_of)


def period_orders(orders: DataFrame, period: Period) -> DataFrame:
    """Order rows of the period; the time range reaches the Parquet scan as pushed filters."""
    return orders.where(F.col("time").isNotNull() & period.contains("time"))


def period_of_label(grain: str, label: str) -> Period:
    """The calendar period a label names (``yyyy-MM-dd``, ``yyyy-MM`` or ``yyyy``)."""
    P.check_grain(grain)
    parts = [int(x) for x in label.split("-")]
    first = dt.date(parts[0], parts[1] if len(parts) > 1 else 1, parts[2] if len(parts) > 2 else 1)
    start, end = P.python_bounds(first, grain)
    if P.python_label(start, grain) != label:
        raise ValueError(f"{label!r} is not a {grain} label")
    return Period(grain, label, start, end)


def previous_period(period: Period) -> Period:
    """The calendar period of the same grain just before ``period``."""
    start, end = P.python_bounds(period.start - dt.timedelta(days=1), period.grain)
    return Period(period.grain, P.python_label(start, period.grain), start, end)
