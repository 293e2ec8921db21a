"""Epoch milliseconds to zone-less timestamps and their calendar parts.

Event times are epoch milliseconds in UTC. ``start_time`` is the Unix epoch plus the whole
seconds of the event, as a ``timestamp_ntz``, so nothing depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_seconds(ts_ms: Column | str) -> Column:
    """Whole seconds since the epoch, rounding down (floor) for any sign; null stays null."""
    ms = _col(ts_ms).cast("long")
    return ((ms - F.pmod(ms, F.lit(1000))) / F.lit(1000)).cast("long")


def start_time(ts_ms: Column | str) -> Column:
    """The epoch plus floor(ts / 1000) seconds, as a timestamp without time zone."""
    return F.timestamp_add("SECOND", epoch_ms_to_seconds(ts_ms), _epoch_ntz())


def last_ms_of_second(t: Column | str) -> Column:
    """Epoch milliseconds of the last instant in the second of a timestamp_ntz.

    Computed from the date and the clock time, so no time zone is involved.
    """
    t = _col(t)
    seconds = F.unix_date(F.to_date(t)).cast("long") * 86_400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
    return seconds * 1000 + 999


def event_date(ts_ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond time."""
    return F.to_date(start_time(ts_ms))


def hour_window(ts_ms: Column | str) -> Column:
    """Start of the hour of an epoch-millisecond time, as a timestamp without time zone.

    Computed on epoch seconds, so no time zone (and no daylight-saving gap) is involved.
    """
    sec = epoch_ms_to_seconds(ts_ms)
    return F.timestamp_add("SECOND", sec - F.pmod(sec, F.lit(3600)), _epoch_ntz())


def calendar_parts(t: Column | str) -> dict[str, Column]:
    """hour, day, week, month, year and weekday of a timestamp_ntz.

    week is the ISO 8601 week (1-53), year the calendar year of the date, and weekday runs
    from Sunday = 0 to Saturday = 6.
    """
    t = _col(t)
    return {
        "hour": F.hour(t).cast("int"),
        "day": F.dayofmonth(t).cast("int"),
        "week": F.weekofyear(t).cast("int"),
        "month": F.month(t).cast("int"),
        "year": F.year(t).cast("int"),
        "weekday": (F.dayofweek(t) - 1).cast("int"),
    }
