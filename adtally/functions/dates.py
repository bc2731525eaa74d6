"""Zone-less date and time expressions used by windows, spines and time rollups."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = _dt.datetime(1970, 1, 1)


def lit_ntz(value: _dt.datetime) -> Column:
    """A zone-less timestamp literal.

    Built from text, because a Python ``datetime`` literal is converted through the process and
    session time zones and can shift when they differ.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def ntz_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", lit_ntz(_EPOCH), ts)


def ntz_hours_between(start: Column, end: Column) -> Column:
    """Hours from ``start`` to ``end`` as a decimal number, both zone-less."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(3_600_000_000.0)


def hour_start(ts: Column) -> Column:
    """The zone-less hour a timestamp falls in; null for a null timestamp."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def week_start(day: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def date_spine(start: Column, end: Column) -> Column:
    """Every day from start to end inclusive; an empty array when start is after end."""
    return F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 DAY"))).otherwise(F.array().cast("array<date>"))


def as_date(value: str | _dt.date) -> _dt.date:
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(value)


def lit_date(value: str | _dt.date) -> Column:
    return F.lit(as_date(value))
