"""Day and time expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_day(c: Column | str, strict: bool = False) -> Column:
    """The first 10 characters read as ``yyyy-MM-dd``.

    The lenient form (default) gives NULL for text that is not a date; the
    strict form raises under ANSI mode.
    """
    head = F.substring(_col(c), 1, 10)
    if strict:
        return F.to_date(head, "yyyy-MM-dd")
    return F.try_to_date(head, "yyyy-MM-dd")


def time_of_day_text(c: Column | str) -> Column:
    """Characters 12 to 19 of a ``yyyy-MM-dd HH:mm:ss`` text: the clock time, compared as text."""
    return F.substring(_col(c), 12, 8)


def wall_time(c: Column | str) -> Column:
    """The first 19 characters as a zone-less wall time; ``T`` may replace the space."""
    head = F.regexp_replace(F.substring(_col(c), 1, 19), "T", " ")
    return F.try_to_timestamp(head, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")


def epoch_to_day(c: Column | str, tz: str | Column) -> Column:
    """Epoch seconds to the calendar day in time zone ``tz``."""
    tz = F.lit(tz) if isinstance(tz, str) else tz
    return F.to_date(F.from_utc_timestamp(F.timestamp_seconds(_col(c)), tz))


def utc_day(c: Column | str) -> Column:
    """Calendar day of a timestamp in UTC (the session runs in UTC)."""
    return F.to_date(F.to_utc_timestamp(_col(c), F.current_timezone()))


def on_day(c: Column | str, day: Column) -> Column:
    """Whether a timestamp falls on ``day`` in UTC, as a range that the scan can use."""
    return (_col(c) >= day.cast("timestamp")) & until_day(c, day)


def until_day(c: Column | str, day: Column) -> Column:
    """Whether a timestamp is before the end of ``day`` in UTC, as a range that the scan can use."""
    return _col(c) < F.date_add(day, 1).cast("timestamp")


def as_date(value: str | dt.date | Column) -> Column:
    """A date literal from text or a ``date``; columns pass through."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(value))


def trailing_days(as_of: str | dt.date | Column, n: int = 7) -> Column:
    """Array of the ``n`` days before ``as_of``, oldest first (empty for ``n < 1``)."""
    if n < 1:
        return F.array().cast("array<date>")
    d = as_date(as_of)
    return F.sequence(F.date_sub(d, n), F.date_sub(d, 1))


def day_label(c: Column | str) -> Column:
    """English weekday, comma, space, ``MM-dd``: e.g. ``Tuesday, 09-26``."""
    return F.date_format(_col(c), "EEEE, MM-dd")
