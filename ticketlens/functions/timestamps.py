"""Parsing of the export's day-first wall-clock text.

The export writes times as ``dd/MM/yyyy HH:mm:ss`` with no zone. A value is
valid only when the whole text has that layout with two-digit fields (four for
the year) and names a real calendar time; anything else parses to NULL, never
to an error, so a single bad row cannot fail a job.

Times are read as UTC wall-clock values. Calendar fields (date, month, weekday,
hour) are taken from the text itself, so they do not depend on the session
time zone, and the timestamp is built for UTC explicitly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DATETIME_FORMAT = "dd/MM/yyyy HH:mm:ss"
_LAYOUT = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _part(c: Column, pos: int, length: int) -> Column:
    return F.substring(c, pos, length).cast("int")


@dataclass(frozen=True)
class WallClock:
    """Calendar fields of a parsed wall-clock text column; all NULL when invalid."""

    ts: Column
    date: Column
    year: Column
    month: Column
    day_of_week: Column
    hour: Column


def wallclock(c: Column | str) -> WallClock:
    """Parse ``dd/MM/yyyy HH:mm:ss`` text.

    The layout is checked by a regular expression; ``try_make_timestamp`` then
    rejects impossible fields (31 February, hour 24, minute 60) by returning NULL.
    Seconds of 60 and year 0, which it would accept, are rejected explicitly. This
    builds the timestamp from integers instead of running a pattern parser per row.
    """
    c = _c(c)
    year, month, day = _part(c, 7, 4), _part(c, 4, 2), _part(c, 1, 2)
    hour, minute, second = _part(c, 12, 2), _part(c, 15, 2), _part(c, 18, 2)
    layout_ok = c.rlike(_LAYOUT) & (second < 60) & (year >= 1)
    ts = F.when(layout_ok, F.try_make_timestamp(year, month, day, hour, minute, second, F.lit("UTC")))
    valid = ts.isNotNull()
    date = F.when(valid, F.make_date(year, month, day))
    return WallClock(
        ts=ts,
        date=date,
        year=F.when(valid, year),
        month=F.when(valid, month),
        day_of_week=F.dayofweek(date),
        hour=F.when(valid, hour),
    )


def is_valid_datetime(c: Column | str) -> Column:
    """True when the text is exactly ``dd/MM/yyyy HH:mm:ss`` and a real time; NULL stays NULL."""
    c = _c(c)
    return F.when(c.isNotNull(), wallclock(c).ts.isNotNull())


def parse_datetime(c: Column | str) -> Column:
    """The UTC timestamp of a wall-clock text, or NULL when it is malformed."""
    return wallclock(c).ts


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (may be negative); NULL if either is NULL."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def instant_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / 86400).cast("int"))
