"""Counts per window and per calendar period.

Distinct counts never add up across windows, so every granularity is
counted from the frames themselves.  Exact distinct counts are expressed as
a dedup on (group, uid) followed by a count: Spark aggregates both steps
partially before each shuffle, the first shuffle is hashed on (group, uid) so
a busy window is spread over many tasks, and the same plan runs on streams,
where ``count_distinct`` is not allowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from window_uniques.functions import time as TM
from window_uniques.operators.frames import with_event_time
from window_uniques.operators.windows import allow_lateness, tumble, with_period

WINDOW = ("window_start", "window_end")

# Longest length of each calendar period, in seconds (for lateness in whole periods).
_LONGEST = {"day": 86400, "week": 7 * 86400, "month": 31 * 86400, "year": 366 * 86400}


def count_per_window(windowed: DataFrame, name: str = "rows") -> DataFrame:
    """Rows per window; an empty window has no row."""
    return windowed.groupBy(*WINDOW).agg(F.count(F.lit(1)).alias(name))


def _per_window(frames: DataFrame, size, distinct_on, name: str) -> DataFrame:
    """Distinct count per window, shuffling only ``window_start`` as the window key.

    ``window_end`` follows from the start and the size, so it is added after
    the aggregation instead of travelling through both shuffles.
    """
    seconds = TM.seconds_of(size)
    counted = distinct_count(tumble(frames, size), ["window_start"], distinct_on, name)
    return with_window_end(counted, seconds).select(*WINDOW, name)


def with_window_end(df: DataFrame, seconds: int) -> DataFrame:
    return df.withColumn("window_end", F.timestamp_seconds(F.unix_seconds("window_start") + F.lit(seconds)))


def distinct_count(df: DataFrame, keys, distinct_on, name: str = "users") -> DataFrame:
    """Exact number of distinct ``distinct_on`` values per ``keys`` group."""
    keys = list(keys)
    distinct_on = list(distinct_on)
    return (
        df.select(*keys, *distinct_on)
        .dropDuplicates(keys + distinct_on)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(name))
    )


def distinct_users_per_window(frames: DataFrame, size="60 seconds", lateness=None) -> DataFrame:
    """Exact distinct users per tumbling window (the documented measure).

    Works on batch and streaming frames; ``lateness`` bounds how late a frame
    may revise its window in a stream (no bound by default).
    """
    if frames.isStreaming:
        return stream_window_counts(frames, "users", size, lateness)
    return _per_window(frames, size, ["uid"], "users")


def distinct_frames_per_window(frames: DataFrame, size="60 seconds", lateness=None) -> DataFrame:
    """Distinct (uid, second) pairs per window (the measure the old job computed)."""
    if frames.isStreaming:
        return stream_window_counts(frames, "frames", size, lateness)
    return _per_window(frames, size, ["uid", "ts"], "users")


def messages_per_window(frames: DataFrame, size="60 seconds") -> DataFrame:
    """Distinct valid messages per window; a retried value counts again."""
    return _per_window(frames, size, ["topic", "partition", "offset"], "rows")


def window_measures(frames: DataFrame, size="60 seconds") -> DataFrame:
    """Messages, distinct (uid, second) frames and distinct users per window.

    Three nested pre-aggregations instead of three distinct aggregates: the
    message level collapses export repeats, the frame level counts messages
    per (uid, second), the user level counts frames per uid.  Rows are
    partitioned by frame from the start, so the first two levels share a shuffle.
    """
    w = tumble(frames, size)
    per_message = (
        w.select("window_start", "uid", "ts", "topic", "partition", "offset")
        .repartition("window_start", "uid", "ts")
        .dropDuplicates()
    )
    per_frame = per_message.groupBy("window_start", "uid", "ts").agg(F.count(F.lit(1)).alias("_m"))
    per_user = per_frame.groupBy("window_start", "uid").agg(
        F.sum("_m").alias("_m"), F.count(F.lit(1)).alias("_f")
    )
    per_window = per_user.groupBy("window_start").agg(
        F.sum("_m").cast("long").alias("rows"),
        F.sum("_f").cast("long").alias("frames"),
        F.count(F.lit(1)).alias("users"),
    )
    return with_window_end(per_window, TM.seconds_of(size)).select(*WINDOW, "rows", "frames", "users")


def distinct_users_per_period(
    frames: DataFrame, period: str, tz: str = "UTC", late_periods: int | None = None
) -> DataFrame:
    """Exact distinct users per calendar ``period`` ('day', 'week', 'month', 'year').

    Works on batch and streaming frames; in a stream ``late_periods`` keeps
    that many earlier periods open to late frames (no bound by default).
    """
    if frames.isStreaming:
        return stream_period_counts(frames, period, tz, late_periods)
    return distinct_count(with_period(frames, period, tz), ["period_start"], ["uid"], "users")


def distinct_users_per_periods(frames: DataFrame, periods=TM.PERIODS, tz: str = "UTC") -> DataFrame:
    """Distinct users for several period kinds in one pass over the frames.

    Frames are reduced to distinct (uid, day) pairs first; only those are
    tagged with their start in every period kind.
    """
    day = F.col("_day")
    tagged = frames.select("uid", TM.local_date(F.col("ts"), tz).alias("_day")).dropDuplicates().select(
        "uid",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(p).alias("period"), TM.period_start_date(day, p).alias("period_start"))
                    for p in periods
                ]
            )
        ).alias("_p"),
    ).select("_p.period", "_p.period_start", "uid")
    return distinct_count(tagged, ["period", "period_start"], ["uid"], "users")


def users_at_all_granularities(frames: DataFrame, tz: str = "UTC") -> DataFrame:
    """Minute, day, week, month and year counts, with TIMESTAMP period starts.

    Frames are reduced to distinct (uid, minute, day) rows before they are copied
    for every period kind; the day is kept because a zone's midnight may fall
    inside a minute.
    """
    day, minute = F.col("_day"), F.timestamp_seconds("_minute")
    kinds = [F.struct(F.lit("minute").alias("period"), minute.alias("period_start"))] + [
        F.struct(
            F.lit(p).alias("period"),
            TM.timestamp_of_date(TM.period_start_date(day, p)).alias("period_start"),
        )
        for p in TM.PERIODS
    ]
    seen = frames.select(
        "uid",
        TM.window_start_seconds(F.col("ts"), 60).alias("_minute"),
        TM.local_date(F.col("ts"), tz).alias("_day"),
    ).dropDuplicates()
    tagged = seen.select("uid", F.explode(F.array(*kinds)).alias("_p")).select(
        "_p.period", "_p.period_start", "uid"
    )
    return distinct_count(tagged, ["period", "period_start"], ["uid"], "users")


def approx_users(df: DataFrame, keys, lg_nom_entries: int = 14) -> DataFrame:
    """Approximate distinct users per group with a fixed-size Theta sketch.

    A Theta sketch keeps at most ``2**lg_nom_entries`` hash values per group
    (the smallest ones), so memory per group is bounded whatever the number
    of users.  Groups with fewer distinct users than that are counted
    exactly; above it the relative standard error is about
    ``1 / sqrt(2**lg_nom_entries)`` (0.8% at 14).  The result depends only
    on the set of users -- not on order, partitioning or repeated messages --
    because the sketch keeps a set of hashes.
    """
    keys = list(keys)
    agg = df.groupBy(*keys).agg(sketch_users(lg_nom_entries).alias("_sk"))
    return agg.select(*keys, F.theta_sketch_estimate("_sk").cast("double").alias("users"))


def sketch_users(lg_nom_entries: int = 14) -> F.Column:
    """Theta sketch of ``uid``.

    The sketch ignores empty strings, while ``""`` is a user of its own; a
    fixed prefix keeps the mapping one-to-one and every input non-empty.
    """
    return F.theta_sketch_agg(F.concat(F.lit("u:"), F.col("uid")), lg_nom_entries)


def stream_window_counts(valid: DataFrame, measure: str = "users", size="60 seconds", lateness=None) -> DataFrame:
    """Running count per window: distinct users, or distinct (uid, second) frames.

    ``count_distinct`` is not allowed on streams, so the stream is deduped on
    (window, uid[, ts]) and then counted.  The dedup key holds the window
    derived from the watermarked event time, so with a lateness bound Spark
    evicts state of closed windows.
    """
    frames = valid if "event_time" in valid.columns else with_event_time(valid)
    frames = allow_lateness(frames, lateness)
    windowed = frames.withColumn("window", F.window("event_time", f"{TM.seconds_of(size)} seconds"))
    if measure == "users":
        key = ["window", "uid"]
    elif measure == "frames":
        key = ["window", "uid", "ts"]
    else:
        raise ValueError("measure must be 'users' or 'frames'")
    counted = windowed.dropDuplicates(key).groupBy("window").agg(F.count(F.lit(1)).alias("users"))
    return counted.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "users"
    )


def stream_period_counts(valid: DataFrame, period: str, tz: str = "UTC", late_periods: int | None = None) -> DataFrame:
    """Running distinct users per calendar period (``period_start`` DATE).

    ``late_periods=n`` keeps at least ``n`` earlier periods open: the
    watermark sits on the period start, delayed by n times the period's
    longest length plus one second.
    """
    start = TM.period_start_date(TM.local_date(F.col("ts"), tz), period)
    frames = valid.withColumn("_period", TM.timestamp_of_date(start))
    if late_periods is not None:
        frames = frames.withWatermark("_period", f"{late_periods * _LONGEST[period] + 1} seconds")
    counted = frames.dropDuplicates(["_period", "uid"]).groupBy("_period").agg(
        F.count(F.lit(1)).alias("users")
    )
    return counted.select(TM.utc_date(F.unix_seconds("_period")).alias("period_start"), "users")
