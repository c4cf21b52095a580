"""Tumbling event-time windows, calendar periods and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from window_uniques.functions import time as TM


def tumble(frames: DataFrame, size="60 seconds", time_col: str = "event_time") -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the epoch-aligned, half-open window.

    Uses ``F.window`` so that a watermark on ``event_time`` carries over to
    the window in streaming queries.
    """
    seconds = TM.seconds_of(size)
    if time_col not in frames.columns:
        frames = frames.withColumn(time_col, F.timestamp_seconds("ts"))
    w = F.window(time_col, f"{seconds} seconds")
    return frames.withColumn("_w", w).select(
        *[c for c in frames.columns],
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
    )


def allow_lateness(frames: DataFrame, lateness=None, time_col: str = "event_time") -> DataFrame:
    """No watermark for ``None`` (every late frame revises its window); else a bound."""
    if lateness is None:
        return frames
    if isinstance(lateness, int):
        lateness = f"{lateness} seconds"
    return frames.withWatermark(time_col, lateness)


def with_period(frames: DataFrame, period: str, tz: str = "UTC") -> DataFrame:
    """Add ``period_start`` (DATE): the local day, Monday week, month or year of ``ts``."""
    day = TM.local_date(F.col("ts"), tz)
    return frames.withColumn("period_start", TM.period_start_date(day, period))
