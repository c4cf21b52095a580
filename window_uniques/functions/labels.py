"""Text forms of window bounds used in report messages.

The report label of a window reads ``From: <start>, To: <end>``.  Each bound
is the English weekday, month, day, year and time of day in UTC, by default
followed by ``:`` and the millisecond of the day, e.g.
``Tuesday,November 13,2018 10:40:00:38400000``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from window_uniques.functions import time as TM

# Pattern of a bound without the millisecond-of-day suffix (Spark datetime pattern).
BOUND_PATTERN = "EEEE,MMMM d,yyyy HH:mm:ss"


_PATTERN_PARTS = re.compile(r"'[^']*'|HH?|mm?|ss?|(?:[^'Hms]|'(?=[^']*$))+")
_OTHER_TIME_LETTERS = re.compile(r"[ahKkSnNA]")


def _formatted(wall: Column, pattern: str) -> Column:
    """Format wall-clock time without passing it through the session's zone.

    ``date_format`` would read it as a moment in that zone and shift hours that a
    clock change skips there.  So only the date goes through it, and the time of day
    is put together from its numbers.
    """
    clock = {"H": F.hour(wall), "m": F.minute(wall), "s": F.floor(F.second(wall))}
    parts = []
    for part in _PATTERN_PARTS.findall(pattern):
        if part[0] in clock:
            number = clock[part[0]].cast("string")
            parts.append(F.lpad(number, 2, "0") if len(part) == 2 else number)
        elif part[0] != "'" and _OTHER_TIME_LETTERS.search(part):
            raise ValueError(f"unsupported time of day in pattern: {part!r}")
        else:
            parts.append(F.date_format(F.to_date(wall), part))
    return F.concat(*parts)


def bound_text(seconds: Column, pattern: str | None = None, millis_of_day: bool = True, tz: str = "UTC") -> Column:
    """Format epoch seconds as a label bound in zone ``tz``.

    ``pattern`` takes Spark's date letters and ``H``, ``m`` and ``s``.
    """
    wall = TM.local_wall_clock(seconds, tz)
    text = _formatted(wall, pattern or BOUND_PATTERN)
    if not millis_of_day:
        return text
    millis = (
        F.hour(wall) * 3600 + F.minute(wall) * 60 + F.second(wall)
    ).cast("long") * 1000
    return F.concat(text, F.lit(":"), millis.cast("string"))


def window_label(start_seconds: Column, end_seconds: Column, **options) -> Column:
    return F.concat(
        F.lit("From: "),
        bound_text(start_seconds, **options),
        F.lit(", To: "),
        bound_text(end_seconds, **options),
    )


def report_key(start_seconds: Column, end_seconds: Column) -> Column:
    """Report message key ``[Users@<start>/<end>]`` in epoch seconds."""
    return F.format_string("[Users@%d/%d]", start_seconds, end_seconds)
