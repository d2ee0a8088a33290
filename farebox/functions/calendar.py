"""Time grains, minute durations, weekday order and month ranges.

All expressions work on wall-clock ``timestamp_ntz`` values and give the same
answer in every session time zone.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English weekday names in calendar order, Monday first.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

_MONTH = re.compile(r"[0-9]{4}-(0[1-9]|1[0-2])")


def trip_duration(start: Column, end: Column) -> Column:
    """Minute boundaries crossed between two wall-clock times, seconds ignored.

    10:00:59 -> 10:01:01 is 1 and 10:00:50 -> 10:00:10 is 0. Built from the
    calendar parts rather than ``timestampdiff``, which truncates elapsed time
    instead and depends on the session zone around daylight-saving changes.
    """
    days = F.datediff(end.cast("date"), start.cast("date")).cast("long")
    return (
        days * F.lit(1440)
        + (F.hour(end) - F.hour(start)).cast("long") * F.lit(60)
        + (F.minute(end) - F.minute(start)).cast("long")
    )


def trip_date(ts: Column) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return ts.cast("date")


def hour_of(ts: Column) -> Column:
    """Hour (0-23) of a wall-clock timestamp."""
    return F.hour(ts).cast("long")


def weekday_name(date: Column) -> Column:
    """Full English weekday name of a date (``dayname`` would give ``Mon``)."""
    return F.date_format(date, "EEEE")


def month_key(date: Column) -> Column:
    """'YYYY-MM' of a date."""
    return F.date_format(date, "yyyy-MM")


def weekday_order(name: Column) -> Column:
    """Calendar position of a weekday name, Monday = 1; 0 for anything else."""
    return F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), name)


def parse_month(month: str) -> tuple[dt.date, dt.date]:
    """First day of a 'YYYY-MM' month and of the month after; rejects anything else."""
    if not isinstance(month, str) or not _MONTH.fullmatch(month):
        raise ValueError(f"month must look like 'YYYY-MM', got {month!r}")
    year, mon = int(month[:4]), int(month[5:])
    first = dt.date(year, mon, 1)
    following = dt.date(year + (mon == 12), mon % 12 + 1, 1)
    return first, following


def in_month(date: Column, month: str) -> Column:
    """Half-open date range of a month, a bare comparison that reaches the scan."""
    first, following = parse_month(month)
    return (date >= F.lit(first)) & (date < F.lit(following))


def ntz(value: str) -> Column:
    """A wall-clock timestamp literal."""
    return F.lit(value).cast("timestamp_ntz")
