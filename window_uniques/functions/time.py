"""Event-time arithmetic on epoch seconds that does not depend on the session zone.

Frames carry ``ts`` as whole epoch seconds (UTC).  Windows, UTC dates and
weeks are computed arithmetically from those seconds, so results are the
same whatever ``spark.sql.session.timeZone`` says.  Wall-clock values for a
named zone are built as ``TIMESTAMP_NTZ`` and converted with
``convert_timezone``, which honours daylight saving.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Durations accepted by ``seconds_of``; calendar units are handled by periods.
_UNIT_SECONDS = {
    "second": 1,
    "seconds": 1,
    "minute": 60,
    "minutes": 60,
    "hour": 3600,
    "hours": 3600,
    "day": 86400,
    "days": 86400,
    "week": 604800,
    "weeks": 604800,
}

PERIODS = ("day", "week", "month", "year")


def seconds_of(size) -> int:
    """Turn ``60``, ``"60 seconds"`` or ``"1 hour"`` into whole seconds."""
    if isinstance(size, int):
        seconds = size
    else:
        amount, unit = str(size).split()
        seconds = int(amount) * _UNIT_SECONDS[unit.lower()]
    if seconds <= 0:
        raise ValueError(f"window size must be positive: {size!r}")
    return seconds


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_start_seconds(ts, size_seconds: int) -> Column:
    """Epoch-aligned start of the half-open window holding ``ts`` (ts >= 0)."""
    ts = _col(ts)
    return ts - F.pmod(ts, F.lit(size_seconds))


def seconds_to_timestamp(seconds) -> Column:
    return F.timestamp_seconds(_col(seconds))


def utc_date(ts) -> Column:
    """UTC calendar date of epoch seconds ``ts``."""
    return F.date_from_unix_date(F.floor(_col(ts) / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_wall_clock(ts) -> Column:
    """``TIMESTAMP_NTZ`` holding the UTC wall-clock time of epoch seconds."""
    ts = _col(ts)
    days = F.floor(ts / F.lit(SECONDS_PER_DAY)).cast("int")
    secs = F.pmod(ts, F.lit(SECONDS_PER_DAY))
    return F.make_timestamp_ntz(
        F.year(F.date_from_unix_date(days)),
        F.month(F.date_from_unix_date(days)),
        F.dayofmonth(F.date_from_unix_date(days)),
        (secs / 3600).cast("int"),
        (F.pmod(secs, F.lit(3600)) / 60).cast("int"),
        F.pmod(secs, F.lit(60)).cast("decimal(8,6)"),
    )


def local_wall_clock(ts, tz: str = "UTC") -> Column:
    """Wall-clock ``TIMESTAMP_NTZ`` of epoch seconds in zone ``tz``."""
    wall = utc_wall_clock(ts)
    if tz.upper() == "UTC":
        return wall
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), wall)


def period_start_date(day: Column, period: str) -> Column:
    """First date of the calendar period holding ``day``; weeks start on Monday."""
    if period == "day":
        return day
    if period == "week":
        return F.date_trunc("week", day).cast("date")
    if period == "month":
        return F.trunc(day, "month")
    if period == "year":
        return F.trunc(day, "year")
    raise ValueError(f"unknown period {period!r}; expected one of {PERIODS}")


def local_date(ts, tz: str = "UTC") -> Column:
    if tz.upper() == "UTC":
        return utc_date(ts)
    return local_wall_clock(ts, tz).cast("date")


def timestamp_of_date(day: Column) -> Column:
    """Midnight UTC of ``day`` as a TIMESTAMP (an instant)."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * F.lit(SECONDS_PER_DAY))
