"""Time helpers that never depend on the session time zone."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(col: Column | str) -> Column:
    """First day of the month of a timestamp or date, as a DATE."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c.cast("date"), "month")


def hours_between(start: Column | str, finish: Column | str) -> Column:
    """(finish - start) in hours as a double, for TIMESTAMP_NTZ columns."""
    return micros_between(start, finish) / F.lit(3.6e9)


def micros_between(start: Column | str, finish: Column | str) -> Column:
    """(finish - start) in microseconds on the wall clock (no DST shifts)."""
    return F.timestamp_diff("MICROSECOND", start, finish)


def micros_ntz(col: Column | str) -> Column:
    """Microseconds since the epoch of a zone-less timestamp, read as UTC wall clock."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col)


def hour_start(col: Column | str) -> Column:
    """A TIMESTAMP_NTZ cut down to the whole hour, staying zone-less."""
    return F.window(col, "1 hour").start


def ntz_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal built from a naive datetime's wall clock."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def utc_instant(value: dt.datetime) -> dt.datetime:
    """A timezone-aware UTC datetime (naive input is taken as UTC)."""
    if value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def cut_to_millis_wall_clock(instant: dt.datetime, source_tz: str = "UTC") -> dt.datetime:
    """A load instant cut (not rounded) to milliseconds, as the source's wall clock."""
    local = utc_instant(instant).astimezone(ZoneInfo(source_tz)).replace(tzinfo=None)
    return local.replace(microsecond=(local.microsecond // 1000) * 1000)
