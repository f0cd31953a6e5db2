"""Calendar periods: labels and half-open ``[start, end)`` bounds for day, month and year.

Filtering on ``time >= start AND time < end`` with literal bounds lets Parquet skip row
groups by their min/max statistics; a filter on a formatted label cannot be pushed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("day", "month", "year")

# Label patterns per grain: zero-padded date, year-month and year.
LABEL_FORMATS = {"day": "yyyy-MM-dd", "month": "yyyy-MM", "year": "yyyy"}


def check_grain(grain: str) -> str:
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")
    return grain


def period_label(time: Column | str, grain: str) -> Column:
    """The period label of a timestamp or date column."""
    return F.date_format(F.col(time) if isinstance(time, str) else time, LABEL_FORMATS[check_grain(grain)])


def period_start(day: Column, grain: str) -> Column:
    """First date of the period holding the date column ``day``."""
    check_grain(grain)
    if grain == "day":
        return day
    return F.trunc(day, "month" if grain == "month" else "year")


def period_end(start: Column, grain: str) -> Column:
    """First date after the period starting at ``start``."""
    check_grain(grain)
    if grain == "day":
        return F.date_add(start, 1)
    return F.add_months(start, 1 if grain == "month" else 12)


def python_bounds(anchor_day: dt.date, grain: str) -> tuple[dt.date, dt.date]:
    """The same bounds as :func:`period_start`/:func:`period_end`, for a driver-side date."""
    check_grain(grain)
    if grain == "day":
        return anchor_day, anchor_day + dt.timedelta(days=1)
    if grain == "month":
        start = anchor_day.replace(day=1)
        end = (start.replace(year=start.year + 1, month=1) if start.month == 12 else start.replace(month=start.month + 1))
        return start, end
    start = anchor_day.replace(month=1, day=1)
    return start, start.replace(year=start.year + 1)


def python_label(start: dt.date, grain: str) -> str:
    """The label :func:`period_label` gives, for a driver-side date (years zero-padded)."""
    check_grain(grain)
    if grain == "day":
        return f"{start.year:04d}-{start.month:02d}-{start.day:02d}"
    if grain == "month":
        return f"{start.year:04d}-{start.month:02d}"
    return f"{start.year:04d}"


def midnight(day: dt.date) -> Column:
    """Zone-less timestamp literal for the start of ``day`` (folded to a constant)."""
    return F.lit(day).cast("timestamp_ntz")


def ntz_literal(value: dt.datetime) -> Column:
    """Zone-less timestamp literal of a driver-side datetime, to the microsecond."""
    return F.lit(value.isoformat(sep=" ", timespec="microseconds")).cast("timestamp_ntz")


def in_range(time: Column, start: dt.date, end: dt.date) -> Column:
    """``start <= time < end`` with zone-less timestamp literals, pushable into scans."""
    return (time >= midnight(start)) & (time < midnight(end))


def not_after(time: Column, as_of: dt.date | None) -> Column:
    """Units dated on or before ``as_of`` (all when ``as_of`` is None)."""
    if as_of is None:
        return F.lit(True)
    return time < midnight(as_of + dt.timedelta(days=1))


def to_date_param(value: dt.date | str | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)



_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def as_instant(ntz: str) -> Column:
    """Zone-less column ``ntz`` read as UTC, as a zoned timestamp (for watermarks and windows).

    Going through epoch microseconds keeps hour and day windows aligned to the stored
    wall clock whatever the session time zone is.
    """
    return F.timestamp_micros(F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, `{ntz}`)"))


def as_wall_clock(instant: str) -> Column:
    """Inverse of :func:`as_instant` for the zoned column named ``instant``."""
    return F.expr(f"timestampadd(MICROSECOND, unix_micros(`{instant}`), {_EPOCH})")
