"""Calendar arithmetic on UTC timestamps stored as TIMESTAMP_NTZ.

Spark's ``date_trunc``, ``unix_micros`` and ``timestampdiff`` convert these values using the session
time zone, which shifts them at daylight-saving transitions. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    date_sub,
    dayofmonth,
    dayofweek,
    expr,
    hour,
    lit,
    month,
    pmod,
    timestamp_add,
    trunc,
    weekofyear,
    year,
)

# Durations in microseconds, matching the unit of ``epoch_micros``.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY


def _column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def timestamp_ntz_literal(ts: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal."""
    return lit(ts.isoformat()).cast("timestamp_ntz")


def duration(micros: int) -> Column:
    """Return an interval literal of ``micros`` microseconds."""
    return expr(f"INTERVAL {micros} MICROSECOND")


def _epoch() -> Column:
    return timestamp_ntz_literal(datetime(1970, 1, 1))


def epoch_micros(ts: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return ((_column(ts) - _epoch()).cast("decimal(18,6)") * SECOND).cast("long")


def from_epoch_micros(micros: Column | str) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return timestamp_add("MICROSECOND", micros, _epoch())


def bucket_index(position: Column | str, width: int) -> Column:
    """Return the bucket index ``floor(position / width)`` for an integer position, which may be negative."""
    position = _column(position)
    return call_function("div", position - pmod(position, lit(width)), lit(width))


def day_of(ts: Column | str) -> Column:
    return _column(ts).cast("date")


def hour_start(ts: Column | str) -> Column:
    return timestamp_add("HOUR", hour(ts), day_of(ts).cast("timestamp_ntz"))


def week_start(ts: Column | str) -> Column:
    """Return the date of the Monday on or before ``ts``."""
    return date_sub(day_of(ts), F.weekday(day_of(ts)))


def month_start(ts: Column | str) -> Column:
    return trunc(day_of(ts), "month")


def weekday(ts: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(day_of(ts)) - 1


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Return the time dimension columns. ``week`` is the ISO-8601 week, but ``year`` is the calendar year."""
    day = day_of(ts)
    parts = {
        "hour": hour(ts),
        "day": dayofmonth(day),
        "week": weekofyear(day),
        "month": month(day),
        "year": year(day),
        "weekday": weekday(day),
    }
    return {name: part.cast("smallint") for name, part in parts.items()}
